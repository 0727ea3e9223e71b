-- Family-1 columns renamed with the suffix _stand.
SELECT id,
       id_job,
       feature_type_1_0 AS feature_type_1_0_stand,
       feature_type_1_1 AS feature_type_1_1_stand,
       feature_type_1_2 AS feature_type_1_2_stand,
       feature_type_1_3 AS feature_type_1_3_stand,
       feature_type_1_4 AS feature_type_1_4_stand,
       feature_type_1_5 AS feature_type_1_5_stand,
       feature_type_1_6 AS feature_type_1_6_stand,
       feature_type_1_7 AS feature_type_1_7_stand,
       feature_type_1_8 AS feature_type_1_8_stand,
       feature_type_1_9 AS feature_type_1_9_stand,
       feature_type_2_0,
       feature_type_2_1,
       feature_type_2_2,
       feature_type_2_3,
       feature_type_2_4,
       feature_type_10_0
FROM feature_test
