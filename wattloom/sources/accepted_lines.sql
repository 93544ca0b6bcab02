-- uses: csv_records, csv_columns, declared_fields
SELECT dataset, file_name, line_no
FROM csv_records JOIN (SELECT DISTINCT file_name, n_names FROM csv_columns) USING (file_name)
WHERE line_no <> 1 AND len(fields) <= n_names
EXCEPT
SELECT dataset, file_name, line_no
FROM declared_fields
WHERE text IS NOT NULL AND (column_type = 'BIGINT' AND whole IS NULL OR column_type = 'DOUBLE' AND number IS NULL)
