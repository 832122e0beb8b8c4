"""Column expression helpers that perform no I/O or shuffles."""
