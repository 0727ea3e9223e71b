-- Family-1 columns replaced in place by their FLOAT value.
SELECT id,
       id_job,
       CAST(feature_type_1_0 AS FLOAT) AS feature_type_1_0,
       CAST(feature_type_1_1 AS FLOAT) AS feature_type_1_1,
       CAST(feature_type_1_2 AS FLOAT) AS feature_type_1_2,
       CAST(feature_type_1_3 AS FLOAT) AS feature_type_1_3,
       CAST(feature_type_1_4 AS FLOAT) AS feature_type_1_4,
       CAST(feature_type_1_5 AS FLOAT) AS feature_type_1_5,
       CAST(feature_type_1_6 AS FLOAT) AS feature_type_1_6,
       CAST(feature_type_1_7 AS FLOAT) AS feature_type_1_7,
       CAST(feature_type_1_8 AS FLOAT) AS feature_type_1_8,
       CAST(feature_type_1_9 AS FLOAT) AS feature_type_1_9,
       feature_type_2_0,
       feature_type_2_1,
       feature_type_2_2,
       feature_type_2_3,
       feature_type_2_4,
       feature_type_10_0
FROM feature_test
