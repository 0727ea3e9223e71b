-- The 20 distinct score cells farthest from the mean.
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
, scored AS (SELECT a.id,
       a.id_job,
       CAST((a.feature_type_1_0::DOUBLE - s.m_feature_type_1_0) / s.s_feature_type_1_0 AS FLOAT) AS feature_type_1_0_stand,
       CAST((a.feature_type_1_1::DOUBLE - s.m_feature_type_1_1) / s.s_feature_type_1_1 AS FLOAT) AS feature_type_1_1_stand,
       CAST((a.feature_type_1_2::DOUBLE - s.m_feature_type_1_2) / s.s_feature_type_1_2 AS FLOAT) AS feature_type_1_2_stand,
       CAST((a.feature_type_1_3::DOUBLE - s.m_feature_type_1_3) / s.s_feature_type_1_3 AS FLOAT) AS feature_type_1_3_stand,
       CAST((a.feature_type_1_4::DOUBLE - s.m_feature_type_1_4) / s.s_feature_type_1_4 AS FLOAT) AS feature_type_1_4_stand,
       CAST((a.feature_type_1_5::DOUBLE - s.m_feature_type_1_5) / s.s_feature_type_1_5 AS FLOAT) AS feature_type_1_5_stand,
       CAST((a.feature_type_1_6::DOUBLE - s.m_feature_type_1_6) / s.s_feature_type_1_6 AS FLOAT) AS feature_type_1_6_stand,
       CAST((a.feature_type_1_7::DOUBLE - s.m_feature_type_1_7) / s.s_feature_type_1_7 AS FLOAT) AS feature_type_1_7_stand,
       CAST((a.feature_type_1_8::DOUBLE - s.m_feature_type_1_8) / s.s_feature_type_1_8 AS FLOAT) AS feature_type_1_8_stand,
       CAST((a.feature_type_1_9::DOUBLE - s.m_feature_type_1_9) / s.s_feature_type_1_9 AS FLOAT) AS feature_type_1_9_stand,
       a.feature_type_2_0,
       a.feature_type_2_1,
       a.feature_type_2_2,
       a.feature_type_2_3,
       a.feature_type_2_4,
       a.feature_type_10_0
FROM feature_test AS a CROSS JOIN s)
SELECT CAST(row_number() OVER (ORDER BY abs(z) DESC, id, series) AS INTEGER) AS rank, id, id_job, series, z
FROM (SELECT DISTINCT * FROM (
  SELECT id, id_job, 'feature_type_1_0_stand' AS series, feature_type_1_0_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_1_stand' AS series, feature_type_1_1_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_2_stand' AS series, feature_type_1_2_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_3_stand' AS series, feature_type_1_3_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_4_stand' AS series, feature_type_1_4_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_5_stand' AS series, feature_type_1_5_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_6_stand' AS series, feature_type_1_6_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_7_stand' AS series, feature_type_1_7_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_8_stand' AS series, feature_type_1_8_stand AS z FROM scored
  UNION ALL
  SELECT id, id_job, 'feature_type_1_9_stand' AS series, feature_type_1_9_stand AS z FROM scored
) WHERE z IS NOT NULL AND NOT isnan(z))
QUALIFY rank <= 20
