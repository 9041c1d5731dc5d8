-- Positions whose route is not in the current lookup.
WITH lookup AS (SELECT r.rt, r.rtnm FROM (SELECT unnest(bustime_response.routes) AS r FROM (SELECT * FROM route_responses ORDER BY requested_at DESC, response_id DESC LIMIT 1))) SELECT vehicle_id, route, destination, latitude, longitude, is_delayed, event_timestamp, minute, year, month, day, hour FROM vehicle_positions p WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.rt = p.route)
