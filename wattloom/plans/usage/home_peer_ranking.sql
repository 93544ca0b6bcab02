-- uses: counted_readings, resident_count
WITH daily AS (
    SELECT homeid, hometype, coalesce(num_residents, 0) AS num_residents,
        sum(total_consumption_wh) / count(DISTINCT timestamp_local::DATE) AS daily_wh
    FROM counted_readings JOIN homes USING (homeid) LEFT JOIN resident_count USING (homeid)
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_peers, rank() OVER (peers ORDER BY round(daily_wh, 6) DESC) AS peer_rank,
    median(daily_wh) OVER peers AS peer_median_wh
FROM daily
WINDOW peers AS (PARTITION BY hometype, num_residents)
