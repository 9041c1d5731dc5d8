-- Hours between the poll on the feed clock and each reported feed time.
WITH elements AS (
    SELECT requested_at, unnest(bustime_response.vehicle) AS v FROM vehicle_responses
), timed AS (
    SELECT requested_at AT TIME ZONE 'America/Chicago' AS poll_clock,
           CASE WHEN regexp_full_match(v.tmstmp, '[0-9]{8} [0-9]{2}:[0-9]{2}') THEN try_strptime(v.tmstmp, '%Y%m%d %H:%M') END AS feed_clock
    FROM elements
)
SELECT CAST(floor(date_diff('minute', feed_clock, poll_clock) / 60.0) AS BIGINT) AS lag_hours,
       CAST(count(*) AS BIGINT) AS elements
FROM timed WHERE feed_clock IS NOT NULL GROUP BY 1
