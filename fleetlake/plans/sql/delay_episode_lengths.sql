-- Each run of delayed observations with the observation that shows it clear.
WITH obs AS (
    SELECT * FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
), seq AS (
    SELECT vehicle_id, event_timestamp, coalesce(is_delayed, false) AS delayed,
           coalesce(lag(is_delayed) OVER w, false) AS prev_delayed,
           lead(is_delayed) OVER w AS next_flag, lead(event_timestamp) OVER w AS next_ts
    FROM obs WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_timestamp)
), runs AS (
    SELECT *, sum(CASE WHEN delayed AND NOT prev_delayed THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS episode
    FROM seq
), episodes AS (
    SELECT vehicle_id, min(event_timestamp) AS started_at, count(*) AS delayed_observations,
           max(CASE WHEN NOT coalesce(next_flag, true) THEN next_ts END) AS recovered_at
    FROM runs WHERE delayed GROUP BY vehicle_id, episode
)
SELECT vehicle_id, started_at, CAST(delayed_observations AS BIGINT) AS delayed_observations, recovered_at,
       CAST(date_diff('second', started_at, recovered_at) AS BIGINT) AS duration_seconds
FROM episodes
