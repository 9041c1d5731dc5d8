-- Hot cells that can be reached from each other over neighbouring hot cells form one place.
WITH RECURSIVE cells AS (
SELECT * FROM (
WITH obs AS (
    SELECT vehicle_id, latitude, longitude, is_delayed
    FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
), cells AS (
SELECT CAST(floor(CAST(latitude AS DECIMAL(18,12)) * 100) / 100 AS DECIMAL(5,2)) AS cell_latitude,
       CAST(floor(CAST(longitude AS DECIMAL(18,12)) * 100) / 100 AS DECIMAL(5,2)) AS cell_longitude, is_delayed
FROM obs
WHERE is_delayed IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT cell_latitude, cell_longitude, count(*) AS observations, count(*) FILTER (is_delayed) AS delayed,
       count(*) FILTER (is_delayed) / count(*) AS delay_rate
FROM cells GROUP BY 1, 2
)), hot AS (
SELECT *, CAST(cell_latitude * 100 AS INTEGER) AS r, CAST(cell_longitude * 100 AS INTEGER) AS c FROM cells
WHERE delayed > 0 AND delayed >= 2 * (SELECT avg(delayed) FROM cells)
), reached AS (
SELECT r AS r0, c AS c0, r, c FROM hot
UNION
SELECT x.r0, x.c0, h.r, h.c FROM reached x JOIN hot h ON abs(h.r - x.r) <= 1 AND abs(h.c - x.c) <= 1
), named AS (
SELECT r, c, min((r0, c0)) AS place FROM reached GROUP BY r, c
)
SELECT arg_min(cell_latitude, (h.r, h.c)) AS cell_latitude, arg_min(cell_longitude, (h.r, h.c)) AS cell_longitude,
       min(cell_longitude) AS west, CAST(max(cell_latitude) + 0.01 AS DECIMAL(5,2)) AS north,
       CAST(max(cell_longitude) + 0.01 AS DECIMAL(5,2)) AS east, count(*) AS cells,
       CAST(sum(observations) AS BIGINT) AS observations, CAST(sum(delayed) AS BIGINT) AS delayed,
       sum(delayed) / sum(observations) AS delay_rate
FROM hot h JOIN named n ON h.r = n.r AND h.c = n.c GROUP BY n.place
