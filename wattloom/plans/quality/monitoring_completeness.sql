-- uses: usable_readings
WITH periods AS (
    SELECT homeid, try_strptime(starttime, '%d/%m/%Y %H:%M') AS opens, try_strptime(endtime, '%d/%m/%Y %H:%M') AS closes
    FROM homes
    WHERE strftime(opens, '%d/%m/%Y %H:%M') = starttime AND strftime(closes, '%d/%m/%Y %H:%M') = endtime
        AND opens <= closes
), measured AS (
    SELECT homeid, date_sub('hour', date_trunc('hour', opens), date_trunc('hour', closes)) + 1 AS expected_hours,
        count(DISTINCT date_trunc('hour', timestamp_local)) FILTER (timestamp_local BETWEEN opens AND closes)
            AS covered_hours,
        count(*) FILTER (timestamp_local NOT BETWEEN opens AND closes) AS n_outside
    FROM periods LEFT JOIN usable_readings USING (homeid)
    GROUP BY ALL
)
SELECT homeid, expected_hours, covered_hours, covered_hours / expected_hours AS completeness, n_outside
FROM homes LEFT JOIN measured USING (homeid)
