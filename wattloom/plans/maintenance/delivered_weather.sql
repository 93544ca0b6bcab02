-- uses: accepted_lines, declared_fields
SELECT file_name, line_no,
    max(text) FILTER (column_name = 'date_hour') AS date_hour,
    max(text) FILTER (column_name = 'locationid') AS locationid,
    max(text) FILTER (column_name = 'weather_type') AS weather_type,
    max(text) FILTER (column_name = 'value') AS value
FROM accepted_lines LEFT JOIN declared_fields USING (dataset, file_name, line_no)
WHERE dataset = 'weather'
GROUP BY ALL
