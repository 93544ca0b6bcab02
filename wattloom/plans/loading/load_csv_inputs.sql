-- uses: csv_records, accepted_lines, declared_fields, declared_columns
WITH loaded AS (
    SELECT dataset, column_name, count(text) AS n_values,
        CASE column_type WHEN 'BIGINT' THEN count(DISTINCT whole) WHEN 'DOUBLE' THEN count(DISTINCT number)
            ELSE count(DISTINCT text) END AS n_distinct
    FROM accepted_lines JOIN declared_fields USING (dataset, file_name, line_no)
    GROUP BY dataset, column_name, column_type
), lines AS (
    SELECT dataset, count(*) AS n_lines, count(accepted_lines.line_no) AS n_accepted
    FROM csv_records LEFT JOIN accepted_lines USING (dataset, file_name, line_no)
    WHERE line_no <> 1
    GROUP BY ALL
)
SELECT dataset, column_name, coalesce(n_accepted, 0) AS n_loaded, coalesce(n_lines - n_accepted, 0) AS n_rejected,
    n_loaded - coalesce(n_values, 0) AS n_null, coalesce(n_distinct, 0) AS n_distinct
FROM declared_columns LEFT JOIN loaded USING (dataset, column_name) LEFT JOIN lines USING (dataset)
