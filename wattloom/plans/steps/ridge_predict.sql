-- uses: prepared_features, ridge_fit
SELECT row_id AS id, greatest(
    (SELECT weight FROM ridge_fit WHERE feature = 'intercept')
    + (SELECT weight FROM ridge_fit WHERE feature = 'physics_heat_loss') * physics_heat_loss
    + (SELECT weight FROM ridge_fit WHERE feature = 'physics_activity') * physics_activity, 0
) AS predicted
FROM prepared_features
WHERE split = 'score'
