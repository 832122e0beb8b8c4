WITH checks AS $warehouse_checks
SELECT * FROM $gated
