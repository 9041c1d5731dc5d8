-- Rows per exact route and event hour.
SELECT route, year, month, day, hour, CAST(count(*) AS BIGINT) AS position_count
FROM vehicle_positions GROUP BY route, year, month, day, hour
