-- Ridge on two features, solved by Cramer's rule.
WITH points AS (
    SELECT coalesce(homeid, 0) AS x, coalesce(roomid, 0) AS z, total_consumption_wh AS y
    FROM readings WHERE isfinite(total_consumption_wh)
), sums AS (
    SELECT regr_sxx(y, x) + 10 AS xx, regr_sxx(y, z) + 10 AS zz, regr_sxy(z, x) AS xz,
        regr_sxy(y, x) AS xy, regr_sxy(y, z) AS zy, avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y
    FROM points
), fit AS (
    SELECT (xy * zz - zy * xz) / (xx * zz - xz * xz) AS wx, (zy * xx - xy * xz) / (xx * zz - xz * xz) AS wz,
        mean_y - wx * mean_x - wz * mean_z AS b
    FROM sums
)
SELECT id, (SELECT greatest(b + wx * coalesce(homeid, 0) + wz * coalesce(roomid, 0), 0) FROM fit) AS predicted
FROM scoring_rows
