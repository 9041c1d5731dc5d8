-- Observations and delay share per route and feed date.
WITH obs AS (
    SELECT * FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
)
SELECT route, CAST(event_timestamp AS DATE) AS feed_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(is_delayed) AS BIGINT) AS flagged, CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) AS delayed,
       CASE WHEN count(is_delayed) > 0 THEN count(*) FILTER (WHERE is_delayed) / count(is_delayed) END AS delay_rate
FROM obs GROUP BY 1, 2
