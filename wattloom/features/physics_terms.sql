-- Training and scoring rows with the two physics terms; heat loss is null without a floor area.
-- uses: joined_rows
SELECT split, row_id, timestamp_local, homeid, roomid, type, location, room_type, floorarea, num_residents,
    coalesce(temperature, 10) AS temperature, floorarea * (20 - coalesce(temperature, 10)) AS physics_heat_loss,
    CASE WHEN hour(timestamp_local) BETWEEN 7 AND 22 THEN num_residents ELSE 0 END AS physics_activity,
    total_consumption_wh
FROM joined_rows
