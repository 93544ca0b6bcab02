-- uses: physics_terms
SELECT * EXCLUDE (split) FROM physics_terms WHERE split = 'train'
