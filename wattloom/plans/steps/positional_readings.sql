-- uses: csv_fields
SELECT file_name, line_no, max(text) FILTER (place = 1) AS timestamp_local, max(whole) FILTER (place = 2) AS homeid,
    max(whole) FILTER (place = 3) AS roomid, max(text) FILTER (place = 4) AS type
FROM csv_fields
WHERE dataset = 'requests' AND n_fields = 4
GROUP BY ALL
HAVING NOT bool_or(place IN (2, 3) AND text IS NOT NULL AND whole IS NULL)
