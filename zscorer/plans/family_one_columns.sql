-- The columns whose names start with feature_type_1_.
SELECT feature_type_1_0, feature_type_1_1, feature_type_1_2, feature_type_1_3, feature_type_1_4, feature_type_1_5, feature_type_1_6, feature_type_1_7, feature_type_1_8, feature_type_1_9
FROM feature_test
