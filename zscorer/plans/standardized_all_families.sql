-- Every feature_type_ feature scored; NULL scores for features that cannot be scaled.
-- favg sums with compensation: avg is off in the tenth digit for values near 1e9, which a small spread makes visible.
WITH s AS (
  SELECT count(feature_type_1_0) AS n_feature_type_1_0, favg(feature_type_1_0::DOUBLE) AS m_feature_type_1_0, stddev_samp(feature_type_1_0::DOUBLE) AS s_feature_type_1_0,
         count(feature_type_1_1) AS n_feature_type_1_1, favg(feature_type_1_1::DOUBLE) AS m_feature_type_1_1, stddev_samp(feature_type_1_1::DOUBLE) AS s_feature_type_1_1,
         count(feature_type_1_2) AS n_feature_type_1_2, favg(feature_type_1_2::DOUBLE) AS m_feature_type_1_2, stddev_samp(feature_type_1_2::DOUBLE) AS s_feature_type_1_2,
         count(feature_type_1_3) AS n_feature_type_1_3, favg(feature_type_1_3::DOUBLE) AS m_feature_type_1_3, stddev_samp(feature_type_1_3::DOUBLE) AS s_feature_type_1_3,
         count(feature_type_1_4) AS n_feature_type_1_4, favg(feature_type_1_4::DOUBLE) AS m_feature_type_1_4, stddev_samp(feature_type_1_4::DOUBLE) AS s_feature_type_1_4,
         count(feature_type_1_5) AS n_feature_type_1_5, favg(feature_type_1_5::DOUBLE) AS m_feature_type_1_5, stddev_samp(feature_type_1_5::DOUBLE) AS s_feature_type_1_5,
         count(feature_type_1_6) AS n_feature_type_1_6, favg(feature_type_1_6::DOUBLE) AS m_feature_type_1_6, stddev_samp(feature_type_1_6::DOUBLE) AS s_feature_type_1_6,
         count(feature_type_1_7) AS n_feature_type_1_7, favg(feature_type_1_7::DOUBLE) AS m_feature_type_1_7, stddev_samp(feature_type_1_7::DOUBLE) AS s_feature_type_1_7,
         count(feature_type_1_8) AS n_feature_type_1_8, favg(feature_type_1_8::DOUBLE) AS m_feature_type_1_8, stddev_samp(feature_type_1_8::DOUBLE) AS s_feature_type_1_8,
         count(feature_type_1_9) AS n_feature_type_1_9, favg(feature_type_1_9::DOUBLE) AS m_feature_type_1_9, stddev_samp(feature_type_1_9::DOUBLE) AS s_feature_type_1_9,
         count(feature_type_2_0) AS n_feature_type_2_0, favg(feature_type_2_0::DOUBLE) AS m_feature_type_2_0, stddev_samp(feature_type_2_0::DOUBLE) AS s_feature_type_2_0,
         count(feature_type_2_1) AS n_feature_type_2_1, favg(feature_type_2_1::DOUBLE) AS m_feature_type_2_1, stddev_samp(feature_type_2_1::DOUBLE) AS s_feature_type_2_1,
         count(feature_type_2_2) AS n_feature_type_2_2, favg(feature_type_2_2::DOUBLE) AS m_feature_type_2_2, stddev_samp(feature_type_2_2::DOUBLE) AS s_feature_type_2_2,
         count(feature_type_2_3) AS n_feature_type_2_3, favg(feature_type_2_3::DOUBLE) AS m_feature_type_2_3, stddev_samp(feature_type_2_3::DOUBLE) AS s_feature_type_2_3,
         count(feature_type_2_4) AS n_feature_type_2_4, favg(feature_type_2_4::DOUBLE) AS m_feature_type_2_4, stddev_samp(feature_type_2_4::DOUBLE) AS s_feature_type_2_4,
         count(feature_type_10_0) AS n_feature_type_10_0, favg(feature_type_10_0::DOUBLE) AS m_feature_type_10_0, stddev_samp(feature_type_10_0::DOUBLE) AS s_feature_type_10_0
  FROM feature_train
)
SELECT a.id,
       a.id_job,
       CASE WHEN s.n_feature_type_1_0 < 2 OR s.s_feature_type_1_0 = 0 THEN NULL ELSE CAST((a.feature_type_1_0::DOUBLE - s.m_feature_type_1_0) / s.s_feature_type_1_0 AS FLOAT) END AS feature_type_1_0_stand,
       CASE WHEN s.n_feature_type_1_1 < 2 OR s.s_feature_type_1_1 = 0 THEN NULL ELSE CAST((a.feature_type_1_1::DOUBLE - s.m_feature_type_1_1) / s.s_feature_type_1_1 AS FLOAT) END AS feature_type_1_1_stand,
       CASE WHEN s.n_feature_type_1_2 < 2 OR s.s_feature_type_1_2 = 0 THEN NULL ELSE CAST((a.feature_type_1_2::DOUBLE - s.m_feature_type_1_2) / s.s_feature_type_1_2 AS FLOAT) END AS feature_type_1_2_stand,
       CASE WHEN s.n_feature_type_1_3 < 2 OR s.s_feature_type_1_3 = 0 THEN NULL ELSE CAST((a.feature_type_1_3::DOUBLE - s.m_feature_type_1_3) / s.s_feature_type_1_3 AS FLOAT) END AS feature_type_1_3_stand,
       CASE WHEN s.n_feature_type_1_4 < 2 OR s.s_feature_type_1_4 = 0 THEN NULL ELSE CAST((a.feature_type_1_4::DOUBLE - s.m_feature_type_1_4) / s.s_feature_type_1_4 AS FLOAT) END AS feature_type_1_4_stand,
       CASE WHEN s.n_feature_type_1_5 < 2 OR s.s_feature_type_1_5 = 0 THEN NULL ELSE CAST((a.feature_type_1_5::DOUBLE - s.m_feature_type_1_5) / s.s_feature_type_1_5 AS FLOAT) END AS feature_type_1_5_stand,
       CASE WHEN s.n_feature_type_1_6 < 2 OR s.s_feature_type_1_6 = 0 THEN NULL ELSE CAST((a.feature_type_1_6::DOUBLE - s.m_feature_type_1_6) / s.s_feature_type_1_6 AS FLOAT) END AS feature_type_1_6_stand,
       CASE WHEN s.n_feature_type_1_7 < 2 OR s.s_feature_type_1_7 = 0 THEN NULL ELSE CAST((a.feature_type_1_7::DOUBLE - s.m_feature_type_1_7) / s.s_feature_type_1_7 AS FLOAT) END AS feature_type_1_7_stand,
       CASE WHEN s.n_feature_type_1_8 < 2 OR s.s_feature_type_1_8 = 0 THEN NULL ELSE CAST((a.feature_type_1_8::DOUBLE - s.m_feature_type_1_8) / s.s_feature_type_1_8 AS FLOAT) END AS feature_type_1_8_stand,
       CASE WHEN s.n_feature_type_1_9 < 2 OR s.s_feature_type_1_9 = 0 THEN NULL ELSE CAST((a.feature_type_1_9::DOUBLE - s.m_feature_type_1_9) / s.s_feature_type_1_9 AS FLOAT) END AS feature_type_1_9_stand,
       CASE WHEN s.n_feature_type_2_0 < 2 OR s.s_feature_type_2_0 = 0 THEN NULL ELSE CAST((a.feature_type_2_0::DOUBLE - s.m_feature_type_2_0) / s.s_feature_type_2_0 AS FLOAT) END AS feature_type_2_0_stand,
       CASE WHEN s.n_feature_type_2_1 < 2 OR s.s_feature_type_2_1 = 0 THEN NULL ELSE CAST((a.feature_type_2_1::DOUBLE - s.m_feature_type_2_1) / s.s_feature_type_2_1 AS FLOAT) END AS feature_type_2_1_stand,
       CASE WHEN s.n_feature_type_2_2 < 2 OR s.s_feature_type_2_2 = 0 THEN NULL ELSE CAST((a.feature_type_2_2::DOUBLE - s.m_feature_type_2_2) / s.s_feature_type_2_2 AS FLOAT) END AS feature_type_2_2_stand,
       CASE WHEN s.n_feature_type_2_3 < 2 OR s.s_feature_type_2_3 = 0 THEN NULL ELSE CAST((a.feature_type_2_3::DOUBLE - s.m_feature_type_2_3) / s.s_feature_type_2_3 AS FLOAT) END AS feature_type_2_3_stand,
       CASE WHEN s.n_feature_type_2_4 < 2 OR s.s_feature_type_2_4 = 0 THEN NULL ELSE CAST((a.feature_type_2_4::DOUBLE - s.m_feature_type_2_4) / s.s_feature_type_2_4 AS FLOAT) END AS feature_type_2_4_stand,
       CASE WHEN s.n_feature_type_10_0 < 2 OR s.s_feature_type_10_0 = 0 THEN NULL ELSE CAST((a.feature_type_10_0::DOUBLE - s.m_feature_type_10_0) / s.s_feature_type_10_0 AS FLOAT) END AS feature_type_10_0_stand
FROM feature_test AS a CROSS JOIN s
