-- Ridge on two features, solved by Cramer's rule.
-- uses: prepared_features
WITH points AS (
    SELECT physics_heat_loss AS x, physics_activity AS z, total_consumption_wh AS y
    FROM prepared_features WHERE isfinite(total_consumption_wh)
), sums AS (
    SELECT regr_sxx(y, x) + 10 AS xx, regr_sxx(y, z) + 10 AS zz, regr_sxy(z, x) AS xz,
        regr_sxy(y, x) AS xy, regr_sxy(y, z) AS zy, avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y
    FROM points
), fit AS (
    SELECT (xy * zz - zy * xz) / (xx * zz - xz * xz) AS wx, (zy * xx - xy * xz) / (xx * zz - xz * xz) AS wz,
        mean_y - wx * mean_x - wz * mean_z AS b
    FROM sums
)
SELECT unnest(['intercept', 'physics_heat_loss', 'physics_activity']) AS feature,
    unnest(['intercept', 'numeric', 'numeric']) AS kind, unnest([b, wx, wz]) AS weight
FROM fit
WHERE b IS NOT NULL
