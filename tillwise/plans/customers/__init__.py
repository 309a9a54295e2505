"""Customer analytics: account flows and customer counts per branch, and one summary row per person."""
