SELECT 'train' AS split, * FROM readings
