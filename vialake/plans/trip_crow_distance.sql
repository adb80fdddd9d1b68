-- Haversine distance between the start and end of each distinct trip.
WITH t AS (SELECT DISTINCT trip_id, start_lat, start_lon, end_lat, end_lon FROM trip_requests),
h AS (
    SELECT trip_id,
           CASE WHEN isfinite(start_lat) AND isfinite(start_lon) AND isfinite(end_lat) AND isfinite(end_lon) THEN
           greatest(0.0, least(1.0, pow(sin(radians(end_lat - start_lat) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2))) END AS h
    FROM t
)
SELECT trip_id, 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km FROM h
