-- uses: hourly_temperatures
WITH spans AS (
    SELECT *, date_sub('hour', date_hour, lead(date_hour) OVER in_time) AS hours, lead(temperature) OVER in_time AS goal
    FROM hourly_temperatures
    WINDOW in_time AS (PARTITION BY locationid ORDER BY date_hour)
)
SELECT *, false AS interpolated FROM hourly_temperatures
UNION ALL
SELECT locationid, date_hour + to_hours(step), temperature + (goal - temperature) * step / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM spans WHERE hours <= 7)
