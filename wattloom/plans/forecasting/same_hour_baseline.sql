-- uses: stacked_rows, counted_readings
SELECT s.row_id AS id, r.row_id AS source_row_id, r.timestamp_local AS source_time,
    CASE WHEN r.total_consumption_wh < 0 THEN 0 ELSE r.total_consumption_wh END AS predicted
FROM (SELECT * FROM stacked_rows WHERE split = 'score') AS s
ASOF LEFT JOIN counted_readings AS r ON r.homeid = s.homeid AND r.roomid = s.roomid AND r.type = s.type
    AND hour(r.timestamp_local) = hour(s.timestamp_local) AND r.timestamp_local < date_trunc('day', s.timestamp_local)
