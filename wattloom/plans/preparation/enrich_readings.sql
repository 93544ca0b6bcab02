-- uses: joined_rows
SELECT split, row_id, timestamp_local, homeid, roomid, type, location, residents, starttime, endtime, income_band,
    hometype, equivalised_income, occupancy, urban_rural_class, urban_rural_name, build_era, smart_monitors,
    smart_automation, occupied_days, occupied_nights, entry_floor, outdoor_space, outdoor_drying, room_type,
    secondarytype, storey, externalwindows, externaldoors, externalwalls, floorarea, height, radiators, trvs,
    clothesdrying, windowsopen, thermostat, othertype, stairup, stairupdoor, stairdown, stairdowndoor, mezzanine,
    num_residents, avg_resident_age, num_electric_appliances, num_other_appliances, conditions,
    last_value(humidity IGNORE NULLS) OVER arrivals AS humidity,
    last_value(temperature IGNORE NULLS) OVER arrivals AS temperature,
    last_value(windspeed IGNORE NULLS) OVER arrivals AS windspeed,
    total_consumption_wh
FROM joined_rows
WINDOW arrivals AS (PARTITION BY split ORDER BY row_id)
