-- Positions per route in the morning peak, hours 7 to 9.
SELECT route, CAST(count(*) AS BIGINT) AS position_count FROM vehicle_positions WHERE hour BETWEEN 7 AND 9 GROUP BY route
