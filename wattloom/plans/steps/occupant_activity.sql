-- uses: physics_terms
SELECT row_id, timestamp_local, num_residents, physics_activity FROM physics_terms WHERE split = 'train'
