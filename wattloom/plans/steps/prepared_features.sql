-- uses: physics_terms
SELECT split, row_id, coalesce(physics_heat_loss, 0) AS physics_heat_loss, physics_activity::DOUBLE AS physics_activity,
    total_consumption_wh
FROM physics_terms
