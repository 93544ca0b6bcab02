-- uses: usable_readings, hourly_weather
WITH points AS (
    SELECT homeid, temperature, total_consumption_wh AS y, unnest(range(10, 23))::INT AS base
    FROM usable_readings JOIN homes USING (homeid)
    JOIN hourly_weather ON locationid = location AND date_hour = nearest_hour
    WHERE type = 'space_heat' AND temperature IS NOT NULL
), fits AS (
    SELECT homeid, count(*) AS n_readings, base, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
        corr(x, y) ** 2 AS r_squared
    FROM (SELECT *, greatest(base - temperature, 0) AS x FROM points)
    GROUP BY homeid, base
    HAVING count(*) >= 48 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
    QUALIFY r_squared >= max(r_squared) OVER (PARTITION BY homeid) - 1e-9
)
SELECT * FROM fits QUALIFY base = min(base) OVER (PARTITION BY homeid)
