-- Every fourth vertex of each route, numbered as steps.
WITH r AS (
    SELECT route_id,
           CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.routes[0].geometry.coordinates') AS DOUBLE[][]) END AS coordinates
    FROM route_documents
), v AS (
    SELECT route_id, CAST(i - 1 AS INTEGER) AS pos, CAST(len(coordinates) AS INTEGER) AS n,
           coordinates[i][1] AS lon, coordinates[i][2] AS lat
    FROM r, range(1, len(coordinates) + 1) t(i)
    WHERE len(coordinates) > 0
), s AS (
    SELECT route_id, CAST(pos // 4 AS INTEGER) AS step, CAST((n + 3) // 4 AS INTEGER) AS steps, pos, lon, lat
    FROM v WHERE pos % 4 = 0
), p AS (
    SELECT *,
           CAST(CASE WHEN steps = 1 THEN 100 ELSE floor(CAST(step AS DOUBLE) / CAST(steps - 1 AS DOUBLE) * 100.0) END AS INTEGER) AS progress,
           CAST(CASE WHEN steps = 1 THEN 100 ELSE floor(CAST(step - 1 AS DOUBLE) / CAST(steps - 1 AS DOUBLE) * 100.0) END AS INTEGER) AS prev
    FROM s
)
SELECT route_id, step, steps, pos, lon, lat FROM s
