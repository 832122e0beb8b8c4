WITH staging AS $staged_raw
SELECT * REPLACE (rpad(day_name, 9, ' ') AS day_name, rpad(month_name, 9, ' ') AS month_name) FROM $calendar
