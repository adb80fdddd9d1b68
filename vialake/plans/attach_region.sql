-- Autonomous community of each Spanish populated place.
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
), es AS (SELECT * FROM g WHERE country_code = 'ES' AND feature_class = 'P' AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLC', 'PPLG'))
SELECT line_no, admin1_code, CASE admin1_code WHEN '01' THEN 'Andalucía' WHEN '02' THEN 'Aragón' WHEN '03' THEN 'Asturias' WHEN '04' THEN 'Baleares' WHEN '05' THEN 'Canarias' WHEN '06' THEN 'Cantabria' WHEN '07' THEN 'Castilla-La Mancha' WHEN '08' THEN 'Castilla y León' WHEN '09' THEN 'Cataluña' WHEN '10' THEN 'Extremadura' WHEN '11' THEN 'Galicia' WHEN '12' THEN 'La Rioja' WHEN '13' THEN 'Madrid' WHEN '14' THEN 'Murcia' WHEN '15' THEN 'Navarra' WHEN '16' THEN 'País Vasco' WHEN '17' THEN 'Valencia' WHEN '18' THEN 'Ceuta' WHEN '19' THEN 'Melilla' ELSE 'Desconocida' END AS comunidad FROM es
