-- uses: mean_resident_age
SELECT * REPLACE (coalesce(num_residents, 0) AS num_residents)
FROM readings LEFT JOIN mean_resident_age USING (homeid)
