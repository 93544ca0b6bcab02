-- uses: accepted_lines, declared_fields
SELECT file_name, line_no,
    max(text) FILTER (column_name = 'timestamp_local') AS timestamp_local,
    max(whole) FILTER (column_name = 'homeid') AS homeid,
    max(whole) FILTER (column_name = 'roomid') AS roomid,
    max(text) FILTER (column_name = 'type') AS type,
    max(number) FILTER (column_name = 'total_consumption_wh') AS total_consumption_wh
FROM accepted_lines LEFT JOIN declared_fields USING (dataset, file_name, line_no)
WHERE dataset = 'readings'
GROUP BY ALL
