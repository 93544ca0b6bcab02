-- uses: rename_columns
SELECT * FROM readings LEFT JOIN rename_columns USING (homeid, roomid)
