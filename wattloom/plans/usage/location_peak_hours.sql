-- uses: counted_readings
WITH per_home AS (
    SELECT location, date_trunc('hour', timestamp_local) AS hour_start, homeid, sum(total_consumption_wh) AS wh
    FROM counted_readings JOIN homes USING (homeid)
    WHERE location IS NOT NULL
    GROUP BY ALL
), per_hour AS (
    SELECT location, date_trunc('month', hour_start)::DATE AS month, hour_start, round(sum(wh), 3) AS total_wh,
        count(*) AS n_homes, first(homeid ORDER BY round(wh, 3) DESC, homeid) AS top_homeid,
        max(round(wh, 3)) AS top_home_wh
    FROM per_home
    GROUP BY ALL
)
SELECT location, month,
    (row_number() OVER (PARTITION BY location, month ORDER BY total_wh DESC, hour_start))::INT AS peak_rank,
    hour_start, total_wh, n_homes, top_homeid, top_home_wh
FROM per_hour
QUALIFY peak_rank <= 3
