"""Handwritten digit recognition: image validation, classifier training, and inference on new scans."""
