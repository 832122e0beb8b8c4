-- The fetches of the daily runs in the one-row table runs (first_run, last_run).
SELECT DISTINCT station_id, run_day::DATE AS run_date, run_day::DATE - days_back::INT AS target_date
FROM station_list, runs, generate_series(first_run, last_run, INTERVAL 1 DAY) r(run_day), range(4) b(days_back)
