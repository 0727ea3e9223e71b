-- Mean of each family-1 feature of the fit table, as FLOAT.
SELECT CAST(avg(feature_type_1_0::DOUBLE) AS FLOAT) AS feature_type_1_0,
       CAST(avg(feature_type_1_1::DOUBLE) AS FLOAT) AS feature_type_1_1,
       CAST(avg(feature_type_1_2::DOUBLE) AS FLOAT) AS feature_type_1_2,
       CAST(avg(feature_type_1_3::DOUBLE) AS FLOAT) AS feature_type_1_3,
       CAST(avg(feature_type_1_4::DOUBLE) AS FLOAT) AS feature_type_1_4,
       CAST(avg(feature_type_1_5::DOUBLE) AS FLOAT) AS feature_type_1_5,
       CAST(avg(feature_type_1_6::DOUBLE) AS FLOAT) AS feature_type_1_6,
       CAST(avg(feature_type_1_7::DOUBLE) AS FLOAT) AS feature_type_1_7,
       CAST(avg(feature_type_1_8::DOUBLE) AS FLOAT) AS feature_type_1_8,
       CAST(avg(feature_type_1_9::DOUBLE) AS FLOAT) AS feature_type_1_9
FROM feature_train
