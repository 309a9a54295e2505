"""Customer segmentation based on the banking questionnaire."""
