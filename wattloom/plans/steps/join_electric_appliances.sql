-- uses: electric_appliance_total
SELECT * REPLACE (coalesce(num_electric_appliances, 0) AS num_electric_appliances)
FROM readings LEFT JOIN electric_appliance_total USING (homeid)
