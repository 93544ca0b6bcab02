-- The first place of each name in each well-formed header.
-- uses: csv_fields
SELECT dataset, file_name, field AS column_name, n_fields AS n_names, min(place) AS place
FROM csv_fields
WHERE line_no = 1 AND dataset <> 'requests'
GROUP BY ALL
