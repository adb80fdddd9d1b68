-- Coordinates of the first route of each stored response; null for invalid or route-less bodies.
SELECT route_id,
       CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.routes[0].geometry.coordinates') AS DOUBLE[][]) END AS coordinates
FROM route_documents
