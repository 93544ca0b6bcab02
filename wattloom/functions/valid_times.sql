-- Every time text in the inputs that is valid, with its time and its nearest hour.
WITH texts AS (
    SELECT timestamp_local AS text FROM readings
    UNION SELECT timestamp_local FROM scoring_rows
    UNION SELECT date_hour FROM weather
)
SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment,
    make_timestamp(round_even(epoch(moment) / 3600, 0)::BIGINT * 3600000000) AS nearest_hour
FROM texts
WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = text AND year(moment) > 0
