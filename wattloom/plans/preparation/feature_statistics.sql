-- uses: physics_features
WITH cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (split, row_id, indicators) FROM physics_features
        WHERE split = 'train' AND isfinite(total_consumption_wh)
    ) ON COLUMNS(* EXCLUDE (total_consumption_wh)) INTO NAME feature VALUE x
)
SELECT feature, count(*) FILTER (x <> 0) AS n_nonzero, avg(x) AS mean, stddev_pop(x) AS stddev,
    min(x) AS minimum, max(x) AS maximum,
    CASE WHEN min(x) < max(x) AND min(total_consumption_wh) < max(total_consumption_wh)
        THEN corr(x, total_consumption_wh) END AS label_correlation
FROM cells
GROUP BY feature
