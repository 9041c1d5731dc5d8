-- The twelve declared data tests with their failure counts.
WITH transitions AS (
WITH obs AS (
    SELECT vehicle_id, event_timestamp, is_delayed
    FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_timestamp
        ORDER BY route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
                 longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
), seq AS (
    SELECT vehicle_id, event_timestamp, is_delayed,
           lag(is_delayed) OVER w AS previous_state,
           lag(event_timestamp) OVER w AS previous_timestamp
    FROM obs
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_timestamp)
)
SELECT vehicle_id,
       is_delayed AS current_state,
       previous_state,
       event_timestamp AS curr_timestamp,
       previous_timestamp,
       CAST(date_diff('second', previous_timestamp, event_timestamp) AS BIGINT) AS delay_duration_seconds
FROM seq
WHERE is_delayed IS NOT NULL AND previous_state IS NOT NULL AND is_delayed <> previous_state
), recoveries AS (
    SELECT vehicle_id, count(*) AS n FROM transitions WHERE previous_state AND NOT current_state GROUP BY vehicle_id
), buckets AS (
    SELECT CASE WHEN delay_duration_seconds < 300 THEN 'Short' WHEN delay_duration_seconds < 3600 THEN 'Medium' ELSE 'Long' END AS delay_duration_category, count(*) AS n
    FROM transitions WHERE previous_state AND NOT current_state GROUP BY 1
)
SELECT 'staging' AS model, 'vehicle_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE vehicle_id IS NULL) AS BIGINT) AS failures FROM vehicle_positions
UNION ALL SELECT 'transitions', 'vehicle_id', 'not_null', count(*) FILTER (WHERE vehicle_id IS NULL) FROM transitions
UNION ALL SELECT 'transitions', 'current_state', 'not_null', count(*) FILTER (WHERE current_state IS NULL) FROM transitions
UNION ALL SELECT 'transitions', 'current_state', 'accepted_values', count(*) FILTER (WHERE current_state IS NOT NULL AND current_state NOT IN (true, false)) FROM transitions
UNION ALL SELECT 'transitions', 'curr_timestamp', 'not_null', count(*) FILTER (WHERE curr_timestamp IS NULL) FROM transitions
UNION ALL SELECT 'transitions', 'curr_timestamp', 'relationships', count(*) FROM transitions t WHERE curr_timestamp IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle_positions s WHERE s.event_timestamp = t.curr_timestamp)
UNION ALL SELECT 'transitions', 'previous_timestamp', 'not_null', count(*) FILTER (WHERE previous_timestamp IS NULL) FROM transitions
UNION ALL SELECT 'transitions', 'previous_timestamp', 'relationships', count(*) FROM transitions t WHERE previous_timestamp IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle_positions s WHERE s.event_timestamp = t.previous_timestamp)
UNION ALL SELECT 'recovery_counts', 'vehicle_id', 'not_null', count(*) FILTER (WHERE vehicle_id IS NULL) FROM recoveries
UNION ALL SELECT 'recovery_counts', 'vehicle_id', 'relationships', count(*) FROM recoveries r WHERE vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transitions t WHERE t.vehicle_id = r.vehicle_id)
UNION ALL SELECT 'duration_buckets', 'delay_duration_category', 'not_null', count(*) FILTER (WHERE delay_duration_category IS NULL) FROM buckets
UNION ALL SELECT 'duration_buckets', 'delay_duration_category', 'accepted_values', count(*) FILTER (WHERE delay_duration_category IS NOT NULL AND delay_duration_category NOT IN ('Short', 'Medium', 'Long')) FROM buckets
