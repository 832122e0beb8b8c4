"""Analyses of the cleaned readings."""
