-- The week from a date on against the week before it, by route.
WITH daily AS (
WITH obs AS (
    SELECT * FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
)
SELECT route, CAST(event_timestamp AS DATE) AS feed_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(is_delayed) AS BIGINT) AS flagged, CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) AS delayed,
       CASE WHEN count(is_delayed) > 0 THEN count(*) FILTER (WHERE is_delayed) / count(is_delayed) END AS delay_rate
FROM obs GROUP BY 1, 2
), spans AS (
SELECT route, feed_date, coalesce(sum(flagged) OVER b, 0) AS n1, coalesce(sum(delayed) OVER b, 0) AS d1,
       coalesce(sum(flagged) OVER a, 0) AS n2, coalesce(sum(delayed) OVER a, 0) AS d2
FROM daily
WINDOW b AS (PARTITION BY route ORDER BY feed_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       a AS (PARTITION BY route ORDER BY feed_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAY FOLLOWING)
), scored AS (
SELECT route, feed_date, d1 / n1 AS share_before, d2 / n2 AS share_after,
       (d2 / n2 - d1 / n1) / sqrt((d1 + d2) / (n1 + n2) * (1 - (d1 + d2) / (n1 + n2)) * (1 / n1 + 1 / n2)) AS score
FROM spans WHERE n1 >= 30 AND n2 >= 30 AND d1 + d2 > 0 AND d1 + d2 < n1 + n2
)
SELECT route, feed_date AS changed_on, share_before, share_after, score
FROM scored s
WHERE abs(score) >= 5 AND NOT EXISTS (
    SELECT 1 FROM scored o WHERE o.route IS NOT DISTINCT FROM s.route AND o.feed_date <> s.feed_date
    AND abs(date_diff('day', o.feed_date, s.feed_date)) <= 6
    AND (abs(o.score) > abs(s.score) OR (abs(o.score) = abs(s.score) AND o.feed_date < s.feed_date)))
