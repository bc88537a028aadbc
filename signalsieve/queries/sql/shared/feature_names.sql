SELECT feature_no, 'f' || feature_no AS feature FROM generate_series(1, 18) AS t(feature_no)
