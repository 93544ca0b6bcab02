SELECT homeid, residents, num_residents, num_residents - residents AS difference, n_readings
FROM (
    SELECT *, (SELECT count(*) FROM persons WHERE persons.homeid = homes.homeid) AS num_residents,
        (SELECT count(*) FROM readings WHERE readings.homeid = homes.homeid) AS n_readings
    FROM homes
)
WHERE residents IS DISTINCT FROM num_residents
