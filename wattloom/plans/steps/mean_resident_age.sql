-- uses: resident_ages
SELECT homeid, count(personid) AS num_residents, avg(age_substring) AS avg_resident_age
FROM resident_ages
WHERE homeid IS NOT NULL
GROUP BY homeid
