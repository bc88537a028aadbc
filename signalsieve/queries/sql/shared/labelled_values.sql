SELECT label, feature, value FROM feature_values WHERE label IN (0, 1) AND isfinite(value)
