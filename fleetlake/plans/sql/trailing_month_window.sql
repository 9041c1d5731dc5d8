-- One calendar month ending on each run date.
SELECT DISTINCT run_date, CAST(run_date - INTERVAL 1 MONTH AS DATE) AS start_date, run_date AS end_date FROM weather_responses
