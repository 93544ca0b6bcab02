-- The numeric features that the cyclic and calendar recipes share.
-- uses: enrich_readings
WITH numbers AS (
    SELECT split, row_id, homeid, roomid, residents, occupied_days, occupied_nights, storey, externalwindows,
        externaldoors, externalwalls, floorarea, height, radiators, windowsopen, thermostat, stairup, stairupdoor,
        stairdown, stairdowndoor, mezzanine, num_residents, avg_resident_age, num_electric_appliances,
        num_other_appliances, humidity, temperature, windspeed
    FROM enrich_readings
)
SELECT split, row_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (split, row_id))::DOUBLE) THEN COLUMNS(* EXCLUDE (split, row_id))::DOUBLE
        ELSE 0 END
FROM numbers
