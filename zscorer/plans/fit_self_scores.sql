-- Moments of the fit table's own scores; every score column must have mean 0 and deviation 1.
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
), scored AS (
  SELECT CAST((t.feature_type_1_0::DOUBLE - s.m_feature_type_1_0) / s.s_feature_type_1_0 AS FLOAT) AS feature_type_1_0, CAST((t.feature_type_1_1::DOUBLE - s.m_feature_type_1_1) / s.s_feature_type_1_1 AS FLOAT) AS feature_type_1_1, CAST((t.feature_type_1_2::DOUBLE - s.m_feature_type_1_2) / s.s_feature_type_1_2 AS FLOAT) AS feature_type_1_2, CAST((t.feature_type_1_3::DOUBLE - s.m_feature_type_1_3) / s.s_feature_type_1_3 AS FLOAT) AS feature_type_1_3, CAST((t.feature_type_1_4::DOUBLE - s.m_feature_type_1_4) / s.s_feature_type_1_4 AS FLOAT) AS feature_type_1_4, CAST((t.feature_type_1_5::DOUBLE - s.m_feature_type_1_5) / s.s_feature_type_1_5 AS FLOAT) AS feature_type_1_5, CAST((t.feature_type_1_6::DOUBLE - s.m_feature_type_1_6) / s.s_feature_type_1_6 AS FLOAT) AS feature_type_1_6, CAST((t.feature_type_1_7::DOUBLE - s.m_feature_type_1_7) / s.s_feature_type_1_7 AS FLOAT) AS feature_type_1_7, CAST((t.feature_type_1_8::DOUBLE - s.m_feature_type_1_8) / s.s_feature_type_1_8 AS FLOAT) AS feature_type_1_8, CAST((t.feature_type_1_9::DOUBLE - s.m_feature_type_1_9) / s.s_feature_type_1_9 AS FLOAT) AS feature_type_1_9 FROM feature_train AS t CROSS JOIN s
), m AS (
SELECT 'feature_type_1_0' AS feature, count(feature_type_1_0) AS n, avg(feature_type_1_0::DOUBLE) AS score_mean, stddev_samp(feature_type_1_0::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_1' AS feature, count(feature_type_1_1) AS n, avg(feature_type_1_1::DOUBLE) AS score_mean, stddev_samp(feature_type_1_1::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_2' AS feature, count(feature_type_1_2) AS n, avg(feature_type_1_2::DOUBLE) AS score_mean, stddev_samp(feature_type_1_2::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_3' AS feature, count(feature_type_1_3) AS n, avg(feature_type_1_3::DOUBLE) AS score_mean, stddev_samp(feature_type_1_3::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_4' AS feature, count(feature_type_1_4) AS n, avg(feature_type_1_4::DOUBLE) AS score_mean, stddev_samp(feature_type_1_4::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_5' AS feature, count(feature_type_1_5) AS n, avg(feature_type_1_5::DOUBLE) AS score_mean, stddev_samp(feature_type_1_5::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_6' AS feature, count(feature_type_1_6) AS n, avg(feature_type_1_6::DOUBLE) AS score_mean, stddev_samp(feature_type_1_6::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_7' AS feature, count(feature_type_1_7) AS n, avg(feature_type_1_7::DOUBLE) AS score_mean, stddev_samp(feature_type_1_7::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_8' AS feature, count(feature_type_1_8) AS n, avg(feature_type_1_8::DOUBLE) AS score_mean, stddev_samp(feature_type_1_8::DOUBLE) AS score_stddev FROM scored
UNION ALL
SELECT 'feature_type_1_9' AS feature, count(feature_type_1_9) AS n, avg(feature_type_1_9::DOUBLE) AS score_mean, stddev_samp(feature_type_1_9::DOUBLE) AS score_stddev FROM scored
)
SELECT feature, n, score_mean, score_stddev,
       coalesce(abs(score_mean) <= 1e-5 AND abs(score_stddev - 1) <= 1e-5, false) AS ok
FROM m
