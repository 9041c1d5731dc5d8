-- Each weather pull stamped with the as-of date 2026-03-29.
SELECT request_id, run_date, DATE '2026-03-29' AS curr_date FROM weather_responses
