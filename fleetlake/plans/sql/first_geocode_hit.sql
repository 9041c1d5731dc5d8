-- First search result of each geocoding response.
SELECT request_id, place, payload.results[1].name AS name,
       payload.results[1].latitude AS latitude, payload.results[1].longitude AS longitude
FROM geocode_responses
