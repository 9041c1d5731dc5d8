-- Polled routes with their position counts.
SELECT a.route, CAST(count(p.route) AS BIGINT) AS position_count FROM (VALUES ('20'), ('56'), ('66'), ('72')) a(route) LEFT JOIN vehicle_positions p ON p.route = a.route GROUP BY a.route
