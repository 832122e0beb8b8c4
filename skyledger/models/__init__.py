"""Transformations from landed documents to staging, dimension and fact tables."""
