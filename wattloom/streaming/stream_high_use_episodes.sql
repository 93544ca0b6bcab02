-- uses: usable_readings
WITH high AS (
    SELECT *, timestamp_local - lag(timestamp_local) OVER (PARTITION BY homeid ORDER BY timestamp_local) AS pause
    FROM usable_readings
    WHERE total_consumption_wh >= 500
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 90 MINUTES) OVER (PARTITION BY homeid ORDER BY timestamp_local) AS episode
    FROM high
)
SELECT homeid, min(timestamp_local) AS episode_start, max(timestamp_local) AS episode_end, count(*) AS n_readings,
    max(total_consumption_wh) AS peak_wh
FROM numbered
GROUP BY homeid, episode
