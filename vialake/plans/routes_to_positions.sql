-- Replayed position events: every fourth vertex, one per distinct whole percent, one second apart.
WITH r AS (
    SELECT route_id,
           CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.routes[0].geometry.coordinates') AS DOUBLE[][]) END AS coordinates
    FROM route_documents
), t AS (SELECT DISTINCT trip_id, vehicle_id, route_id, start_ts FROM trip_requests),
c AS (
    SELECT t.trip_id, t.vehicle_id, f.model, t.start_ts, r.coordinates, CAST((len(r.coordinates) + 3) // 4 AS INTEGER) AS steps
    FROM t JOIN fleet_vehicles f ON f.vehicle_id = t.vehicle_id JOIN r ON r.route_id = t.route_id
    WHERE len(r.coordinates) > 0
), s AS (
    SELECT c.*, CAST(k AS INTEGER) AS step,
           CAST(CASE WHEN steps = 1 THEN 100 ELSE floor(CAST(k AS DOUBLE) / CAST(steps - 1 AS DOUBLE) * 100.0) END AS INTEGER) AS progress,
           CAST(CASE WHEN steps = 1 THEN 100 ELSE floor(CAST(k - 1 AS DOUBLE) / CAST(steps - 1 AS DOUBLE) * 100.0) END AS INTEGER) AS prev
    FROM c, range(0, steps) g(k)
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY step) - 1 AS rank_in_trip
    FROM s WHERE step = 0 OR progress <> prev
)
SELECT trip_id, vehicle_id, model,
       coordinates[step * 4 + 1][2] AS latitude, coordinates[step * 4 + 1][1] AS longitude,
       strftime(start_ts + to_seconds(rank_in_trip), '%Y-%m-%d %H:%M:%S') AS data_timestamp,
       CAST(progress AS VARCHAR) || '%' AS progress
FROM kept
