-- One landed weather pull per run date.
SELECT run_date,
       'weather/year=' || strftime(run_date, '%Y') || '/month=' || strftime(run_date, '%m') || '/day=' || strftime(run_date, '%d') || '/raw.json' AS object_key,
       request_id,
       CAST(coalesce(len(payload.hourly.time), 0) AS INTEGER) AS hour_count,
       CAST(coalesce(len(list_filter(payload.hourly.temperature_2m, lambda t: t IS NULL)), 0) AS INTEGER) AS null_temperatures
FROM weather_responses
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY request_id DESC) = 1
