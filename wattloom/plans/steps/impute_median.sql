-- uses: exact_median
SELECT row_id, coalesce(floorarea, (SELECT median_floorarea FROM exact_median), 0) AS floorarea
FROM readings LEFT JOIN rooms USING (homeid, roomid)
