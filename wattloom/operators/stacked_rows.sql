-- Training and scoring rows with parsed times.
-- uses: valid_times
SELECT split, row_id, moment AS timestamp_local, nearest_hour, homeid, roomid, type, total_consumption_wh
FROM (
    SELECT 'train' AS split, * FROM readings
    UNION ALL SELECT 'score', id, timestamp_local, homeid, roomid, type, NULL FROM scoring_rows
) AS raw
LEFT JOIN valid_times ON text = raw.timestamp_local
