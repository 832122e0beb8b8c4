SELECT * EXCLUDE (layer), CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM $lake_checks
