-- Populated places with finite plain-number coordinates, as doubles.
WITH g AS (
SELECT line_no,
       nullif(string_split(line, chr(9))[1], '') AS geonameid,
       nullif(string_split(line, chr(9))[2], '') AS name,
       nullif(string_split(line, chr(9))[3], '') AS asciiname,
       nullif(string_split(line, chr(9))[4], '') AS alternatenames,
       nullif(string_split(line, chr(9))[5], '') AS lat,
       nullif(string_split(line, chr(9))[6], '') AS lon,
       nullif(string_split(line, chr(9))[7], '') AS feature_class,
       nullif(string_split(line, chr(9))[8], '') AS feature_code,
       nullif(string_split(line, chr(9))[9], '') AS country_code,
       nullif(string_split(line, chr(9))[10], '') AS cc2,
       nullif(string_split(line, chr(9))[11], '') AS admin1_code,
       nullif(string_split(line, chr(9))[12], '') AS admin2_code,
       nullif(string_split(line, chr(9))[13], '') AS admin3_code,
       nullif(string_split(line, chr(9))[14], '') AS admin4_code,
       nullif(string_split(line, chr(9))[15], '') AS population,
       nullif(string_split(line, chr(9))[16], '') AS elevation,
       nullif(string_split(line, chr(9))[17], '') AS dem,
       nullif(string_split(line, chr(9))[18], '') AS timezone,
       nullif(string_split(line, chr(9))[19], '') AS modification_date
FROM gazetteer_lines WHERE length(line) > 0
), c AS (
    SELECT line_no, geonameid, name, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM g WHERE feature_class = 'P' AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLC', 'PPLG')
)
SELECT * FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL
