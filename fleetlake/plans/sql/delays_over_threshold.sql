-- Routes with more than 10 delayed rows.
SELECT route, CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) AS delay FROM vehicle_positions GROUP BY route HAVING count(*) FILTER (WHERE is_delayed) > 10
