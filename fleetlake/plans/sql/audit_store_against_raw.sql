-- Landed documents and markers, with the position keys that the store lacks.
WITH landed AS (
    SELECT 'raw/transit/vehicles/year=' || strftime(slot_utc, '%Y') || '/month=' || strftime(slot_utc, '%m')
           || '/day=' || strftime(slot_utc, '%d') || '/hour=' || strftime(slot_utc, '%H')
           || '/batch=' || batch || '/vehicles.json' AS object_key, envelope
    FROM (
        SELECT batch, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS slot_utc, bustime_response AS envelope
        FROM vehicle_responses
        QUALIFY row_number() OVER (
            PARTITION BY batch, date_trunc('hour', requested_at AT TIME ZONE 'UTC')
            ORDER BY requested_at DESC, response_id DESC) = 1
    )
), elements AS (
    SELECT object_key, unnest(envelope.vehicle) AS v FROM landed
), typed AS (
    SELECT object_key,
           CASE WHEN regexp_full_match(v.vid, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(v.vid) AS INTEGER) END AS vehicle_id,
           CASE WHEN regexp_full_match(v.tmstmp, '[0-9]{8} [0-9]{2}:[0-9]{2}') THEN try_strptime(v.tmstmp, '%Y%m%d %H:%M') END AS event_timestamp
    FROM elements
), totals AS (
    SELECT object_key, count(*) AS elements, count(*) FILTER (event_timestamp IS NULL) AS rejected FROM typed GROUP BY ALL
), expected AS (
    SELECT DISTINCT object_key, vehicle_id, event_timestamp FROM typed WHERE event_timestamp IS NOT NULL
), compared AS (
    SELECT object_key, count(*) AS expected_keys, count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM vehicle_positions p
        WHERE p.vehicle_id IS NOT DISTINCT FROM e.vehicle_id AND p.event_timestamp = e.event_timestamp)) AS missing_keys
    FROM expected e GROUP BY ALL
), marked AS (
    SELECT DISTINCT 'raw/transit/vehicles/' || marker_key[24:-6] || '/vehicles.json' AS object_key
    FROM done_markers WHERE marker_key LIKE 'processed/\_checkpoints/_%.done' ESCAPE '\'
), documents AS (
    SELECT object_key FROM landed UNION SELECT object_key FROM marked
)
SELECT object_key, object_key IN (SELECT object_key FROM landed) AS landed, object_key IN (SELECT object_key FROM marked) AS marked,
       coalesce(elements, 0) AS elements, coalesce(rejected, 0) AS rejected,
       coalesce(expected_keys, 0) AS expected_keys, coalesce(missing_keys, 0) AS missing_keys
FROM documents LEFT JOIN totals USING (object_key) LEFT JOIN compared USING (object_key)
