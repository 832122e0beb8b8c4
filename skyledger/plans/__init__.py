"""Idempotent batch jobs. Each is safe to rerun with the same arguments."""
