-- Every landed position with its nearest usable locality's id and haversine distance (brute force).
WITH p AS (
    SELECT row_number() OVER () AS rid, key, latitude, longitude,
           regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS tlat,
           regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS tlon
    FROM landed_positions
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(tlat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tlat AS DOUBLE) END AS plat,
           CASE WHEN regexp_full_match(tlon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tlon AS DOUBLE) END AS plon
    FROM p
), usable AS (
    SELECT * FROM parsed WHERE plat IS NOT NULL AND plon IS NOT NULL AND isfinite(plat) AND isfinite(plon)
), q AS (
    SELECT locality_id, lat, lon FROM locality_snapshot WHERE isfinite(lat) AND isfinite(lon)
), pairs AS (
    SELECT u.rid, q.locality_id,
           greatest(0.0, least(1.0, pow(sin(radians(q.lat - u.plat) / 2), 2)
               + cos(radians(u.plat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - u.plon) / 2), 2))) AS h
    FROM usable u, q
), best AS (
    SELECT rid, arg_min(struct_pack(id := locality_id, h := h), struct_pack(h := h, id := locality_id)) AS b
    FROM pairs GROUP BY rid
)
SELECT p.key, p.latitude, p.longitude, b.b.id AS locality_id,
       2 * 6371 * atan2(sqrt(b.b.h), sqrt(1 - b.b.h)) AS distance_km
FROM p LEFT JOIN best b ON p.rid = b.rid
