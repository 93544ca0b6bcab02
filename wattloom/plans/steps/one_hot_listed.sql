-- uses: physics_indicators
SELECT row_id, indicators FROM physics_indicators WHERE split = 'train'
