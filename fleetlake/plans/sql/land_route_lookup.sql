-- Routes of the latest route response.
SELECT response_id, requested_at, r.rt, r.rtnm, r.rtclr, r.rtdd FROM (SELECT response_id, requested_at, unnest(bustime_response.routes) AS r FROM (SELECT * FROM route_responses ORDER BY requested_at DESC, response_id DESC LIMIT 1))
