-- The columns that a file of each dataset should have.
SELECT dataset, column_name, column_type FROM (
    SELECT 'readings' AS dataset, * FROM (DESCRIBE readings)
    UNION ALL SELECT 'scoring_rows' AS dataset, * FROM (DESCRIBE scoring_rows)
    UNION ALL SELECT 'weather' AS dataset, * FROM (DESCRIBE weather)
    UNION ALL SELECT 'homes' AS dataset, * FROM (DESCRIBE homes)
    UNION ALL SELECT 'rooms' AS dataset, * FROM (DESCRIBE rooms)
    UNION ALL SELECT 'persons' AS dataset, * FROM (DESCRIBE persons)
    UNION ALL SELECT 'appliances' AS dataset, * FROM (DESCRIBE appliances)
    UNION ALL SELECT 'other_appliances' AS dataset, * FROM (DESCRIBE other_appliances)
)
WHERE column_name <> 'row_id'
