SELECT homeid, count(*) AS n_readings, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM readings
WHERE homeid IS NOT NULL
GROUP BY homeid
QUALIFY n_readings * 100 >= n_total
