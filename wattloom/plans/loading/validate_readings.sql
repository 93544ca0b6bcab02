-- uses: valid_times
SELECT r.*, CASE
    WHEN moment IS NULL THEN 'bad_time'
    WHEN r.homeid IS NULL OR r.roomid IS NULL OR r.type IS NULL THEN 'missing_key'
    WHEN homes.homeid IS NULL THEN 'unknown_home'
    WHEN rooms.roomid IS NULL THEN 'unknown_room'
    WHEN total_consumption_wh IS NULL OR NOT isfinite(total_consumption_wh) THEN 'bad_value'
    WHEN total_consumption_wh < 0 THEN 'negative_value'
END AS reason
FROM readings AS r
LEFT JOIN valid_times ON text = timestamp_local
LEFT JOIN homes ON homes.homeid = r.homeid
LEFT JOIN rooms ON rooms.homeid = r.homeid AND rooms.roomid = r.roomid
WHERE reason IS NOT NULL
