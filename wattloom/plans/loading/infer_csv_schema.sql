-- uses: csv_fields, csv_columns
SELECT c.dataset, column_name,
    CASE WHEN count(number) < count(text) THEN 'string'
        WHEN count(text) > 0 AND count(whole) = count(text) THEN 'bigint' ELSE 'double' END AS inferred_type,
    count(text) AS n_values, count(text) - count(number) AS n_non_numeric
FROM csv_columns AS c
LEFT JOIN csv_fields AS f ON f.file_name = c.file_name AND f.place = c.place AND line_no <> 1 AND n_fields <= n_names
GROUP BY c.dataset, column_name
