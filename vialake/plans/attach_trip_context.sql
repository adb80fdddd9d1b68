-- Each distinct trip with a fleet vehicle and a stored route document.
WITH r AS (
    SELECT route_id,
           CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.routes[0].geometry.coordinates') AS DOUBLE[][]) END AS coordinates
    FROM route_documents
), t AS (SELECT DISTINCT trip_id, vehicle_id, route_id, start_ts FROM trip_requests)
SELECT t.trip_id, t.vehicle_id, f.model, t.route_id, t.start_ts, r.coordinates
FROM t JOIN fleet_vehicles f ON f.vehicle_id = t.vehicle_id JOIN r ON r.route_id = t.route_id
