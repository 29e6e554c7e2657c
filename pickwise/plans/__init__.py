"""Whole jobs: each reads the stored tables of a data folder and returns a result DataFrame."""
