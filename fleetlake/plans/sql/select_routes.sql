-- Positions on the polled routes 20, 56, 66, 72.
SELECT vehicle_id, route, destination, latitude, longitude, is_delayed, event_timestamp, minute, year, month, day, hour FROM vehicle_positions WHERE route IN ('20', '56', '66', '72')
