-- Landed responses carrying errors.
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
)
SELECT object_key, coalesce(envelope.error[1].msg, 'Unknown error') AS message,
       CAST(len(envelope.error) AS INTEGER) AS error_count,
       coalesce(len(envelope.vehicle), 0) > 0 AS has_vehicles
FROM keyed WHERE len(envelope.error) > 0
