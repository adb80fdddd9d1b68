-- Display label of every snapshot locality.
SELECT locality_id, concat_ws(', ', name, province) AS label FROM locality_snapshot
