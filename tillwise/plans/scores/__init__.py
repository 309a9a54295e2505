"""Validate the external credit bureau's default score against observed loan outcomes."""
