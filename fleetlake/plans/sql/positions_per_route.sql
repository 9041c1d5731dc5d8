-- Stored rows per exact route value.
SELECT route, CAST(count(*) AS BIGINT) AS position_count FROM vehicle_positions GROUP BY route
