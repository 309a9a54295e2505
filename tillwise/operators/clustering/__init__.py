"""Clustering, dimensionality reduction and distance computation over a shared table of weighted points."""
