-- uses: fallback_features
SELECT 'train' AS split, fallback_features.*, total_consumption_wh FROM fallback_features JOIN readings USING (row_id)
