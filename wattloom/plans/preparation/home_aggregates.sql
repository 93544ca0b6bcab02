-- uses: mean_resident_age, electric_appliance_total, other_appliance_total
SELECT homeid, coalesce(num_residents, 0) AS num_residents, avg_resident_age,
    coalesce(num_electric_appliances, 0) AS num_electric_appliances,
    coalesce(num_other_appliances, 0) AS num_other_appliances
FROM mean_resident_age FULL JOIN electric_appliance_total USING (homeid) FULL JOIN other_appliance_total USING (homeid)
