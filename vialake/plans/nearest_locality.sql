-- Every landed position with the label of its nearest usable locality (brute force).
WITH p AS (
    SELECT row_number() OVER () AS rid, *,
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
    SELECT locality_id, concat_ws(', ', name, province) AS label, lat, lon
    FROM locality_snapshot WHERE isfinite(lat) AND isfinite(lon)
), ranked AS (
    SELECT u.rid,
           arg_min(q.label, struct_pack(h := pow(sin(radians(q.lat - u.plat) / 2), 2)
                   + cos(radians(u.plat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - u.plon) / 2), 2),
                   id := q.locality_id)) AS label
    FROM usable u, q
    GROUP BY u.rid
)
SELECT p.key, p.vehicle_id, p.model, p.latitude, p.longitude, p.data_timestamp, p.progress,
       coalesce(r.label, 'Desconocido') AS localidad_actual
FROM p LEFT JOIN ranked r ON p.rid = r.rid
