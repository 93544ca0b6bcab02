SELECT id AS row_id, timestamp_local, homeid, roomid, type FROM scoring_rows
