"""Credit risk: default prediction, approval cutoff selection and feature importance."""
