WITH checks AS $lake_checks
SELECT * FROM $gated
