"""Readers for the match feed, its daily CSV exports and the dimension tables."""
