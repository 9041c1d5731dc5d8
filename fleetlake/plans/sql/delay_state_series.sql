-- Every observation with its flag and the one before, its own on the first.
WITH obs AS (
    SELECT vehicle_id, event_timestamp, is_delayed
    FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
)
SELECT vehicle_id, event_timestamp AS curr_timestamp, is_delayed AS current_state,
       CASE WHEN row_number() OVER w = 1 THEN is_delayed ELSE lag(is_delayed) OVER w END AS previous_state,
       lag(event_timestamp) OVER w AS previous_timestamp,
       CAST(date_diff('second', lag(event_timestamp) OVER w, event_timestamp) AS BIGINT) AS delay_duration_seconds
FROM obs
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_timestamp)
