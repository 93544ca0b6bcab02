-- One row per training or scoring row and text feature. The cyclic recipe uses the first 22, calendar all 25.
-- uses: joined_rows
SELECT split, row_id, generate_subscripts(map_keys(texts), 1) AS place, unnest(map_keys(texts)) AS column_name,
    unnest(map_values(texts)) AS level
FROM (
    SELECT split, row_id, struct_pack(
        type, location, starttime, endtime, income_band, hometype, equivalised_income, occupancy, urban_rural_class,
        urban_rural_name, build_era, smart_monitors, smart_automation, entry_floor, outdoor_space, outdoor_drying,
        room_type, secondarytype, trvs, clothesdrying, othertype, conditions,
        hour_cat := hour(timestamp_local), month_cat := month(timestamp_local),
        weekday_cat := isodow(timestamp_local) - 1
    )::MAP(VARCHAR, VARCHAR) AS texts
    FROM joined_rows
)
