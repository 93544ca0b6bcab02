-- uses: prepare_feature_tables
SELECT split, n_rows, n_features FROM prepare_feature_tables WHERE recipe = 'cyclic' AND n_rows > 0
