-- uses: joined_rows
SELECT split, location, count(*) AS n_rows, count(*) FILTER (timestamp_local IS NULL) AS n_no_time,
    count(*) FILTER (NOT has_home) AS n_no_home, count(*) FILTER (NOT has_room) AS n_no_room,
    count(*) FILTER (num_residents = 0) AS n_no_residents, count(*) FILTER (temperature IS NULL) AS n_no_temperature,
    count(*) FILTER (temperature IS NULL AND lender IS NOT NULL AND lender IS DISTINCT FROM location) AS n_borrowed
FROM (
    SELECT *, last_value(CASE WHEN temperature IS NOT NULL THEN location END IGNORE NULLS)
        OVER (PARTITION BY split ORDER BY row_id) AS lender
    FROM joined_rows
)
GROUP BY ALL
