SELECT row_id, coalesce(homeid, 0)::DOUBLE AS homeid, coalesce(roomid, 0)::DOUBLE AS roomid FROM readings
