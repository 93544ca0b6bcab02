-- uses: other_appliance_total
SELECT * REPLACE (coalesce(num_other_appliances, 0) AS num_other_appliances)
FROM readings LEFT JOIN other_appliance_total USING (homeid)
