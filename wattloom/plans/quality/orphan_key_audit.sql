WITH children (child_table, parent_table, link) AS (
    SELECT 'readings', 'homes', homeid::VARCHAR FROM readings
    UNION ALL SELECT 'scoring_rows', 'homes', homeid::VARCHAR FROM scoring_rows
    UNION ALL SELECT 'rooms', 'homes', homeid::VARCHAR FROM rooms
    UNION ALL SELECT 'persons', 'homes', homeid::VARCHAR FROM persons
    UNION ALL SELECT 'appliances', 'homes', homeid::VARCHAR FROM appliances
    UNION ALL SELECT 'other_appliances', 'homes', homeid::VARCHAR FROM other_appliances
    UNION ALL SELECT 'readings', 'rooms', homeid || '/' || roomid FROM readings
    UNION ALL SELECT 'scoring_rows', 'rooms', homeid || '/' || roomid FROM scoring_rows
    UNION ALL SELECT 'appliances', 'rooms', homeid || '/' || roomid FROM appliances
    UNION ALL SELECT 'homes', 'weather', location FROM homes
), parents (parent_table, link, found) AS (
    SELECT 'homes', homeid::VARCHAR, true FROM homes
    UNION SELECT 'rooms', homeid || '/' || roomid, true FROM rooms
    UNION SELECT 'weather', locationid, true FROM weather
)
SELECT child_table, parent_table, count(*) AS n_rows, count(*) - count(link) AS n_null,
    count(link) FILTER (found IS NULL) AS n_orphan, count(DISTINCT link) FILTER (found IS NULL) AS n_orphan_keys
FROM children LEFT JOIN parents USING (parent_table, link)
GROUP BY ALL
