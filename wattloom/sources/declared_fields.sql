-- The fields of data lines that belong to a declared column.
-- uses: csv_fields, csv_columns, declared_columns
SELECT dataset, file_name, line_no, column_name, column_type, text, whole, number
FROM csv_fields JOIN csv_columns USING (dataset, file_name, place) JOIN declared_columns USING (dataset, column_name)
WHERE line_no <> 1
