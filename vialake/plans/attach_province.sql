-- Province of each Spanish populated place by its two-part code.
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
), es AS (SELECT * FROM g WHERE country_code = 'ES' AND feature_class = 'P' AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLC', 'PPLG')), names AS (
    SELECT code, arg_max(name, line_no) AS name FROM (
        SELECT line_no, string_split(line, chr(9))[1] AS code,
               regexp_replace(string_split(line, chr(9))[2], '^\s+|\s+$', '', 'g') AS name
        FROM admin2_lines
        WHERE len(string_split(line, chr(9))) >= 2 AND starts_with(string_split(line, chr(9))[1], 'ES.')
    ) GROUP BY code
)
SELECT es.line_no, es.admin1_code, es.admin2_code, coalesce(names.name, 'Desconocida') AS province
FROM es LEFT JOIN names ON names.code = 'ES.' || admin2_code
