SELECT median(floorarea::DOUBLE) AS median_floorarea FROM readings JOIN rooms USING (homeid, roomid)
