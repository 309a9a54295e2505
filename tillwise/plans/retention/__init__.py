"""Cohort retention: the share of customers still active N months after joining."""
