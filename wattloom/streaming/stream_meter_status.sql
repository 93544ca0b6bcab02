-- uses: usable_readings
SELECT r.homeid, r.roomid, r.type, count(*) AS n_rows, count(*) - count(u.row_id) AS n_bad,
    min(u.timestamp_local) AS first_time, max(u.timestamp_local) AS last_time,
    first(u.total_consumption_wh ORDER BY u.timestamp_local DESC NULLS LAST, u.row_id DESC) AS last_wh
FROM readings AS r LEFT JOIN usable_readings AS u ON u.row_id = r.row_id
WHERE r.homeid IS NOT NULL AND r.roomid IS NOT NULL AND r.type IS NOT NULL
GROUP BY ALL
