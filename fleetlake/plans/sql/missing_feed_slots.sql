-- UTC hours without a response between each batch's first and last one.
WITH h AS (
    SELECT DISTINCT batch, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hr FROM vehicle_responses
), span AS (
    SELECT batch, unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) AS hr FROM h GROUP BY batch
)
SELECT s.batch, s.hr AT TIME ZONE 'UTC' AS slot_start FROM span s
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.batch = s.batch AND h.hr = s.hr)
