-- uses: time_parts
SELECT row_id, timestamp_local, hour::VARCHAR AS hour_cat, month::VARCHAR AS month_cat, weekday::VARCHAR AS weekday_cat
FROM time_parts
