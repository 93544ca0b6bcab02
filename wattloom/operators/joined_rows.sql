-- Training and scoring rows with everything attached and nothing filled.
-- uses: rows_with_weather, home_aggregates
SELECT r.*, homes.* EXCLUDE (homeid, location), rooms.type AS room_type, rooms.* EXCLUDE (homeid, roomid, type),
    coalesce(num_residents, 0) AS num_residents, avg_resident_age,
    coalesce(num_electric_appliances, 0) AS num_electric_appliances,
    coalesce(num_other_appliances, 0) AS num_other_appliances,
    homes.homeid IS NOT NULL AS has_home, rooms.roomid IS NOT NULL AS has_room
FROM rows_with_weather AS r
LEFT JOIN homes ON homes.homeid = r.homeid
LEFT JOIN rooms ON rooms.homeid = r.homeid AND rooms.roomid = r.roomid
LEFT JOIN home_aggregates ON home_aggregates.homeid = r.homeid
