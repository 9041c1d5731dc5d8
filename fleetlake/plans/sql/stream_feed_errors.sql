-- Every response with a non-empty error array, retries included.
SELECT response_id, batch, requested_at, coalesce(bustime_response.error[1].msg, 'Unknown error') AS message,
       coalesce(len(bustime_response.vehicle), 0) > 0 AS has_vehicles
FROM vehicle_responses WHERE len(bustime_response.error) > 0
