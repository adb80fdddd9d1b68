-- Code and stripped name of every code line with at least two tab-separated fields.
SELECT line_no, string_split(line, chr(9))[1] AS code,
       regexp_replace(string_split(line, chr(9))[2], '^\s+|\s+$', '', 'g') AS name
FROM admin2_lines
WHERE len(string_split(line, chr(9))) >= 2
