-- Runs of lookups that list a route with the same texts.
WITH lookups AS (
SELECT response_id, requested_at, bustime_response.routes AS routes, row_number() OVER (ORDER BY requested_at, response_id) AS n
FROM route_responses WHERE len(bustime_response.routes) > 0
), listed AS (
SELECT n, unnest(routes) AS r FROM lookups
), versions AS (
SELECT n, r.rt AS rt, r.rtnm AS rtnm, r.rtclr AS rtclr, r.rtdd AS rtdd FROM listed WHERE r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n, r.rt ORDER BY r.rtnm NULLS LAST, r.rtclr NULLS LAST, r.rtdd NULLS LAST) = 1
), runs AS (
SELECT *, n - row_number() OVER (PARTITION BY rt, rtnm, rtclr, rtdd ORDER BY n) AS run FROM versions
), spans AS (
SELECT rt, rtnm, rtclr, rtdd, min(n) AS first, max(n) + 1 AS after FROM runs GROUP BY rt, rtnm, rtclr, rtdd, run
)
SELECT s.rt, f.response_id AS first_response_id, s.rtnm, s.rtclr, s.rtdd, f.requested_at AS valid_from, e.requested_at AS valid_to
FROM spans s JOIN lookups f ON f.n = s.first LEFT JOIN lookups e ON e.n = s.after
