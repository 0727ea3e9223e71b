-- Every apply row's id with the fit table's statistics of each family-1 feature.
WITH s AS (
  SELECT avg(feature_type_1_0::DOUBLE) AS m_feature_type_1_0, stddev_samp(feature_type_1_0::DOUBLE) AS s_feature_type_1_0,
         avg(feature_type_1_1::DOUBLE) AS m_feature_type_1_1, stddev_samp(feature_type_1_1::DOUBLE) AS s_feature_type_1_1,
         avg(feature_type_1_2::DOUBLE) AS m_feature_type_1_2, stddev_samp(feature_type_1_2::DOUBLE) AS s_feature_type_1_2,
         avg(feature_type_1_3::DOUBLE) AS m_feature_type_1_3, stddev_samp(feature_type_1_3::DOUBLE) AS s_feature_type_1_3,
         avg(feature_type_1_4::DOUBLE) AS m_feature_type_1_4, stddev_samp(feature_type_1_4::DOUBLE) AS s_feature_type_1_4,
         avg(feature_type_1_5::DOUBLE) AS m_feature_type_1_5, stddev_samp(feature_type_1_5::DOUBLE) AS s_feature_type_1_5,
         avg(feature_type_1_6::DOUBLE) AS m_feature_type_1_6, stddev_samp(feature_type_1_6::DOUBLE) AS s_feature_type_1_6,
         avg(feature_type_1_7::DOUBLE) AS m_feature_type_1_7, stddev_samp(feature_type_1_7::DOUBLE) AS s_feature_type_1_7,
         avg(feature_type_1_8::DOUBLE) AS m_feature_type_1_8, stddev_samp(feature_type_1_8::DOUBLE) AS s_feature_type_1_8,
         avg(feature_type_1_9::DOUBLE) AS m_feature_type_1_9, stddev_samp(feature_type_1_9::DOUBLE) AS s_feature_type_1_9
  FROM feature_train
)
SELECT a.id,
       CAST(s.m_feature_type_1_0 AS FLOAT) AS feature_type_1_0_mean,
       CAST(s.s_feature_type_1_0 AS FLOAT) AS feature_type_1_0_stddev,
       CAST(s.m_feature_type_1_1 AS FLOAT) AS feature_type_1_1_mean,
       CAST(s.s_feature_type_1_1 AS FLOAT) AS feature_type_1_1_stddev,
       CAST(s.m_feature_type_1_2 AS FLOAT) AS feature_type_1_2_mean,
       CAST(s.s_feature_type_1_2 AS FLOAT) AS feature_type_1_2_stddev,
       CAST(s.m_feature_type_1_3 AS FLOAT) AS feature_type_1_3_mean,
       CAST(s.s_feature_type_1_3 AS FLOAT) AS feature_type_1_3_stddev,
       CAST(s.m_feature_type_1_4 AS FLOAT) AS feature_type_1_4_mean,
       CAST(s.s_feature_type_1_4 AS FLOAT) AS feature_type_1_4_stddev,
       CAST(s.m_feature_type_1_5 AS FLOAT) AS feature_type_1_5_mean,
       CAST(s.s_feature_type_1_5 AS FLOAT) AS feature_type_1_5_stddev,
       CAST(s.m_feature_type_1_6 AS FLOAT) AS feature_type_1_6_mean,
       CAST(s.s_feature_type_1_6 AS FLOAT) AS feature_type_1_6_stddev,
       CAST(s.m_feature_type_1_7 AS FLOAT) AS feature_type_1_7_mean,
       CAST(s.s_feature_type_1_7 AS FLOAT) AS feature_type_1_7_stddev,
       CAST(s.m_feature_type_1_8 AS FLOAT) AS feature_type_1_8_mean,
       CAST(s.s_feature_type_1_8 AS FLOAT) AS feature_type_1_8_stddev,
       CAST(s.m_feature_type_1_9 AS FLOAT) AS feature_type_1_9_mean,
       CAST(s.s_feature_type_1_9 AS FLOAT) AS feature_type_1_9_stddev
FROM feature_test AS a CROSS JOIN s
