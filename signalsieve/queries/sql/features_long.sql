SELECT collision_id, label, feature, value FROM feature_values
