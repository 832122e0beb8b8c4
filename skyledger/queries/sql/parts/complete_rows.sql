SELECT * FROM raw_observations WHERE COLUMNS(*) IS NOT NULL
