"""Reports on the health of the service, the lake and the raw table."""
