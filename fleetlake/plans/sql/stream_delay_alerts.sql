-- Every report that shows a delay its vehicle's previous report did not show.
WITH elements AS (
    SELECT response_id, generate_subscripts(bustime_response.vehicle, 1) AS idx, unnest(bustime_response.vehicle) AS v
    FROM vehicle_responses
), typed AS (
    SELECT response_id, idx, v.rt AS route, v.des AS destination, v.dly AS is_delayed,
           CASE WHEN regexp_full_match(v.vid, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(v.vid) AS INTEGER) END AS vehicle_id,
           CASE WHEN regexp_full_match(v.tmstmp, '[0-9]{8} [0-9]{2}:[0-9]{2}') THEN try_strptime(v.tmstmp, '%Y%m%d %H:%M') END AS event_timestamp
    FROM elements
), reports AS (
    SELECT * FROM typed WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL AND is_delayed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_timestamp ORDER BY response_id, idx) = 1
)
SELECT vehicle_id, event_timestamp AS delayed_since, route, destination
FROM reports
QUALIFY is_delayed AND NOT coalesce(lag(is_delayed) OVER (PARTITION BY vehicle_id ORDER BY event_timestamp), false)
