-- uses: infer_csv_schema
WITH loaded AS (
    SELECT DISTINCT dataset, file_name, line_no
    FROM csv_records JOIN csv_columns USING (dataset, file_name)
    WHERE line_no <> 1 AND len(fields) <= n_names
)
SELECT dataset, file_name, line_no, column_name,
    CASE inferred_type WHEN 'bigint' THEN whole END AS bigint_value,
    CASE inferred_type WHEN 'double' THEN number END AS double_value,
    CASE inferred_type WHEN 'string' THEN text END AS string_value
FROM loaded JOIN infer_csv_schema USING (dataset)
LEFT JOIN csv_columns USING (dataset, file_name, column_name)
LEFT JOIN csv_fields USING (dataset, file_name, line_no, place)
