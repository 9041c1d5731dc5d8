-- Run dates one week later and one week earlier.
SELECT request_id, run_date, CAST(run_date + INTERVAL 7 DAY AS DATE) AS week_after,
       CAST(run_date - INTERVAL 7 DAY AS DATE) AS week_before
FROM weather_responses
