-- uses: delivered_homes
WITH incoming AS (
    SELECT * EXCLUDE (file_name, line_no) FROM delivered_homes
    WHERE homeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY homeid ORDER BY file_name DESC, line_no DESC) = 1
), changed AS (
    SELECT * FROM incoming EXCEPT SELECT * FROM homes
)
SELECT *, CASE WHEN homeid IN (SELECT homeid FROM homes) THEN 'updated' ELSE 'inserted' END AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM homes ANTI JOIN changed USING (homeid)
