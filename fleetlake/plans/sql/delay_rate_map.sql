-- Observations and delay share per cell of 0.01 degrees.
WITH obs AS (
    SELECT vehicle_id, latitude, longitude, is_delayed
    FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
), cells AS (
SELECT CAST(floor(CAST(latitude AS DECIMAL(18,12)) * 100) / 100 AS DECIMAL(5,2)) AS cell_latitude,
       CAST(floor(CAST(longitude AS DECIMAL(18,12)) * 100) / 100 AS DECIMAL(5,2)) AS cell_longitude, is_delayed
FROM obs
WHERE is_delayed IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT cell_latitude, cell_longitude, count(*) AS observations, count(*) FILTER (is_delayed) AS delayed,
       count(*) FILTER (is_delayed) / count(*) AS delay_rate
FROM cells GROUP BY 1, 2
