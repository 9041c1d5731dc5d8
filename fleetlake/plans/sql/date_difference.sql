-- Days from each run date to the as-of date 2026-03-29.
SELECT request_id, run_date, CAST(DATE '2026-03-29' - run_date AS INTEGER) AS days_to_as_of FROM weather_responses
