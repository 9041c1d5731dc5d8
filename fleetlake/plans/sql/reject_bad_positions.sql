-- Vehicle elements of pending documents whose feed time cannot be read.
WITH landed AS (
    SELECT batch, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS slot_utc, response_id,
           requested_at, bustime_response AS envelope
    FROM vehicle_responses
    QUALIFY row_number() OVER (
        PARTITION BY batch, date_trunc('hour', requested_at AT TIME ZONE 'UTC')
        ORDER BY requested_at DESC, response_id DESC) = 1
), keyed AS (
    SELECT *,
           'raw/transit/vehicles/year=' || strftime(slot_utc, '%Y') || '/month=' || strftime(slot_utc, '%m')
           || '/day=' || strftime(slot_utc, '%d') || '/hour=' || strftime(slot_utc, '%H')
           || '/batch=' || batch || '/vehicles.json' AS object_key
    FROM landed
), marked AS (
    SELECT *, regexp_replace(regexp_replace(object_key, '^raw/transit/vehicles/', 'processed/_checkpoints/'),
                             '/vehicles[.]json$', '.done') AS marker_key
    FROM keyed
), pending AS (
    SELECT * FROM marked WHERE marker_key NOT IN (SELECT marker_key FROM done_markers WHERE marker_key IS NOT NULL)
), elements AS (
    SELECT object_key, CAST(generate_subscripts(envelope.vehicle, 1) - 1 AS INTEGER) AS element_index,
           unnest(envelope.vehicle) AS v
    FROM pending
)
SELECT object_key, element_index, v.vid AS vid, v.tmstmp AS tmstmp,
       CASE WHEN v.tmstmp IS NULL OR trim(v.tmstmp) = '' THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM elements WHERE (CASE WHEN regexp_full_match(v.tmstmp, '[0-9]{8} [0-9]{2}:[0-9]{2}') THEN try_strptime(v.tmstmp, '%Y%m%d %H:%M') END) IS NULL
