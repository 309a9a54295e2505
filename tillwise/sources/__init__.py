"""Readers and writers for bank tables, text exports, scanned images and result tables."""
