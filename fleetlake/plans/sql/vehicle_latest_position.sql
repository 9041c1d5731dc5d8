-- The latest position of every vehicle.
SELECT vehicle_id, event_timestamp, route, destination, latitude, longitude, is_delayed
FROM vehicle_positions WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_timestamp DESC, route ASC NULLS LAST, destination ASC NULLS LAST, latitude ASC NULLS LAST,
             longitude ASC NULLS LAST, is_delayed ASC NULLS LAST) = 1
