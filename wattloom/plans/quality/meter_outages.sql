-- uses: counted_readings
SELECT homeid, roomid, type, timestamp_local AS last_seen,
    lead(timestamp_local) OVER (PARTITION BY homeid, roomid, type ORDER BY timestamp_local) AS next_seen,
    date_diff('second', last_seen, next_seen) AS gap_seconds
FROM counted_readings
QUALIFY gap_seconds > 3 * 3600
