-- uses: joined_rows, exact_median, physics_indicators, stacked_rows
WITH filled AS (
    SELECT *, coalesce(floorarea, (SELECT median_floorarea FROM exact_median)) AS area,
        coalesce(temperature, 10) AS outdoors, coalesce(hour(timestamp_local) BETWEEN 7 AND 22, false)::INT AS awake
    FROM joined_rows
), raw AS (
    SELECT split, row_id, homeid, roomid, type, residents, income_band, equivalised_income, occupancy,
        urban_rural_class, urban_rural_name, build_era, smart_monitors, smart_automation, occupied_days,
        occupied_nights, entry_floor, outdoor_space, outdoor_drying, secondarytype, storey, externalwindows,
        externaldoors, externalwalls, area AS floorarea, height, radiators, trvs, clothesdrying, windowsopen,
        thermostat, othertype, stairup, stairupdoor, stairdown, stairdowndoor, mezzanine, num_residents,
        num_electric_appliances AS num_appliances,
        humidity, outdoors AS temperature, windspeed, hour(timestamp_local) AS hour,
        area * (20 - outdoors) AS physics_heat_loss, awake AS is_active, num_residents * awake AS physics_activity
    FROM filled
), numbers AS (
    SELECT split, row_id,
        CASE WHEN COLUMNS(* EXCLUDE (split, row_id))::VARCHAR SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            AND isfinite(try_cast(COLUMNS(* EXCLUDE (split, row_id)) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE (split, row_id)) AS DOUBLE) ELSE 0 END
    FROM raw
)
SELECT numbers.*, indicators, total_consumption_wh
FROM numbers JOIN physics_indicators USING (split, row_id) JOIN stacked_rows USING (split, row_id)
