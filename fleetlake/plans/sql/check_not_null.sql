-- Rows with a NULL vehicle_id.
SELECT vehicle_id, route, destination, latitude, longitude, is_delayed, event_timestamp, minute, year, month, day, hour FROM vehicle_positions WHERE vehicle_id IS NULL
