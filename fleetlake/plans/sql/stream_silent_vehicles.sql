-- Reports that no other report of the vehicle follows within 24 hours.
WITH elements AS (
    SELECT unnest(bustime_response.vehicle) AS v FROM vehicle_responses
), reports AS (
    SELECT vehicle_id, event_timestamp FROM vehicle_positions
    UNION
    SELECT CASE WHEN regexp_full_match(v.vid, '[ 	]*[+-]?[0-9]+[ 	]*') THEN TRY_CAST(trim(v.vid) AS INTEGER) END,
           CASE WHEN regexp_full_match(v.tmstmp, '[0-9]{8} [0-9]{2}:[0-9]{2}') THEN try_strptime(v.tmstmp, '%Y%m%d %H:%M') END
    FROM elements
), polled AS (
    SELECT max(CASE WHEN make_timestamp(epoch_us(requested_at)) >= TIMESTAMP '2026-03-08 08:00' AND make_timestamp(epoch_us(requested_at)) < TIMESTAMP '2026-11-01 07:00'
            THEN make_timestamp(epoch_us(requested_at)) - INTERVAL 5 HOUR ELSE make_timestamp(epoch_us(requested_at)) - INTERVAL 6 HOUR END) AS latest FROM vehicle_responses
), series AS (
    SELECT vehicle_id, event_timestamp AS silent_since, lead(event_timestamp) OVER (PARTITION BY vehicle_id ORDER BY event_timestamp) AS resumed_at
    FROM reports WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT vehicle_id, silent_since, resumed_at FROM series, polled
WHERE silent_since <= latest - INTERVAL 24 HOUR AND (resumed_at IS NULL OR resumed_at >= silent_since + INTERVAL 24 HOUR)
