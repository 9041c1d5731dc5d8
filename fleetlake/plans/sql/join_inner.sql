-- Positions with the current route name.
WITH lookup AS (SELECT r.rt, r.rtnm FROM (SELECT unnest(bustime_response.routes) AS r FROM (SELECT * FROM route_responses ORDER BY requested_at DESC, response_id DESC LIMIT 1))) SELECT p.vehicle_id, p.event_timestamp, p.route, l.rt, l.rtnm FROM vehicle_positions p JOIN lookup l ON p.route = l.rt
