-- uses: timed_readings, hourly_weather
WITH latest AS (
    SELECT row_id, location, date_hour, temperature, date_diff('second', date_hour, timestamp_local) AS age
    FROM timed_readings LEFT JOIN homes USING (homeid)
    ASOF LEFT JOIN (SELECT * FROM hourly_weather WHERE temperature IS NOT NULL)
        ON locationid = location AND date_hour <= timestamp_local
)
SELECT row_id, location, CASE WHEN age <= 6 * 3600 THEN date_hour END AS observed_at,
    CASE WHEN age <= 6 * 3600 THEN temperature END AS temperature, CASE WHEN age <= 6 * 3600 THEN age END AS age_seconds
FROM latest
