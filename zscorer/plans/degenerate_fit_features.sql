-- Fit-table features that cannot be standardized, with the reason.
SELECT feature, n, reason FROM (
  SELECT feature, n, CASE WHEN n = 0 THEN 'no_values' WHEN n = 1 THEN 'one_value' WHEN sd = 0 THEN 'zero_deviation' END AS reason
  FROM (
    SELECT 'feature_type_1_0' AS feature, count(feature_type_1_0) AS n, stddev_samp(feature_type_1_0::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_1' AS feature, count(feature_type_1_1) AS n, stddev_samp(feature_type_1_1::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_2' AS feature, count(feature_type_1_2) AS n, stddev_samp(feature_type_1_2::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_3' AS feature, count(feature_type_1_3) AS n, stddev_samp(feature_type_1_3::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_4' AS feature, count(feature_type_1_4) AS n, stddev_samp(feature_type_1_4::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_5' AS feature, count(feature_type_1_5) AS n, stddev_samp(feature_type_1_5::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_6' AS feature, count(feature_type_1_6) AS n, stddev_samp(feature_type_1_6::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_7' AS feature, count(feature_type_1_7) AS n, stddev_samp(feature_type_1_7::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_8' AS feature, count(feature_type_1_8) AS n, stddev_samp(feature_type_1_8::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_1_9' AS feature, count(feature_type_1_9) AS n, stddev_samp(feature_type_1_9::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_2_0' AS feature, count(feature_type_2_0) AS n, stddev_samp(feature_type_2_0::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_2_1' AS feature, count(feature_type_2_1) AS n, stddev_samp(feature_type_2_1::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_2_2' AS feature, count(feature_type_2_2) AS n, stddev_samp(feature_type_2_2::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_2_3' AS feature, count(feature_type_2_3) AS n, stddev_samp(feature_type_2_3::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_2_4' AS feature, count(feature_type_2_4) AS n, stddev_samp(feature_type_2_4::DOUBLE) AS sd FROM feature_train
    UNION ALL
    SELECT 'feature_type_10_0' AS feature, count(feature_type_10_0) AS n, stddev_samp(feature_type_10_0::DOUBLE) AS sd FROM feature_train
  )
) WHERE reason IS NOT NULL
