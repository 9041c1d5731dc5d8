-- Each position beside the latest temperature reading at or before its time.
WITH hours AS (
SELECT run_date, request_id, generate_subscripts(payload.hourly.time, 1) AS i, payload.hourly AS h FROM weather_responses
), latest AS (
SELECT try_strptime(h.time[i], '%Y-%m-%dT%H:%M') AS reading_time, h.temperature_2m[i] AS temperature
FROM hours WHERE regexp_full_match(h.time[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
QUALIFY row_number() OVER (PARTITION BY h.time[i] ORDER BY run_date DESC, request_id DESC, i DESC) = 1
), readings AS (
SELECT * FROM latest WHERE reading_time IS NOT NULL AND temperature IS NOT NULL
)
SELECT p.vehicle_id, p.event_timestamp, p.route, p.is_delayed, r.reading_time, r.temperature
FROM vehicle_positions p ASOF LEFT JOIN readings r ON p.event_timestamp >= r.reading_time
