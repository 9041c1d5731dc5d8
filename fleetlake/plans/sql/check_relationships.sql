-- Non-NULL routes missing from the current lookup, with row counts.
WITH lookup AS (SELECT r.rt, r.rtnm FROM (SELECT unnest(bustime_response.routes) AS r FROM (SELECT * FROM route_responses ORDER BY requested_at DESC, response_id DESC LIMIT 1))) SELECT route, CAST(count(*) AS BIGINT) AS orphan_rows FROM vehicle_positions p WHERE route IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup l WHERE l.rt = p.route) GROUP BY route
