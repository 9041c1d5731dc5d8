-- Share of delayed observations per feed hour beside that hour's temperature.
WITH obs AS (
    SELECT * FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
), per_hour AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, count(is_delayed) AS observations,
           count(*) FILTER (WHERE is_delayed) AS delayed
    FROM obs GROUP BY 1
), wx AS (
    SELECT run_date, request_id, unnest(payload.hourly.time) AS hour_text, unnest(payload.hourly.temperature_2m) AS t
    FROM weather_responses
), wx_latest AS (
    SELECT hour_text, t FROM wx
    QUALIFY row_number() OVER (PARTITION BY hour_text ORDER BY run_date DESC, request_id DESC, t DESC NULLS LAST) = 1
)
SELECT p.hour_start, CAST(p.observations AS BIGINT) AS observations, CAST(p.delayed AS BIGINT) AS delayed,
       CASE WHEN p.observations > 0 THEN p.delayed / p.observations END AS delay_rate, w.t AS temperature
FROM per_hour p LEFT JOIN wx_latest w ON w.hour_text = strftime(p.hour_start, '%Y-%m-%dT%H:%M')
