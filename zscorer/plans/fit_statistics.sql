-- One row per family-1 feature: schema position, count, mean and sample deviation.
SELECT 'feature_type_1_0' AS feature, 2 AS position, count(feature_type_1_0) AS n, avg(feature_type_1_0::DOUBLE) AS mean, stddev_samp(feature_type_1_0::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_1' AS feature, 3 AS position, count(feature_type_1_1) AS n, avg(feature_type_1_1::DOUBLE) AS mean, stddev_samp(feature_type_1_1::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_2' AS feature, 4 AS position, count(feature_type_1_2) AS n, avg(feature_type_1_2::DOUBLE) AS mean, stddev_samp(feature_type_1_2::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_3' AS feature, 5 AS position, count(feature_type_1_3) AS n, avg(feature_type_1_3::DOUBLE) AS mean, stddev_samp(feature_type_1_3::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_4' AS feature, 6 AS position, count(feature_type_1_4) AS n, avg(feature_type_1_4::DOUBLE) AS mean, stddev_samp(feature_type_1_4::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_5' AS feature, 7 AS position, count(feature_type_1_5) AS n, avg(feature_type_1_5::DOUBLE) AS mean, stddev_samp(feature_type_1_5::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_6' AS feature, 8 AS position, count(feature_type_1_6) AS n, avg(feature_type_1_6::DOUBLE) AS mean, stddev_samp(feature_type_1_6::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_7' AS feature, 9 AS position, count(feature_type_1_7) AS n, avg(feature_type_1_7::DOUBLE) AS mean, stddev_samp(feature_type_1_7::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_8' AS feature, 10 AS position, count(feature_type_1_8) AS n, avg(feature_type_1_8::DOUBLE) AS mean, stddev_samp(feature_type_1_8::DOUBLE) AS stddev FROM feature_train
UNION ALL
SELECT 'feature_type_1_9' AS feature, 11 AS position, count(feature_type_1_9) AS n, avg(feature_type_1_9::DOUBLE) AS mean, stddev_samp(feature_type_1_9::DOUBLE) AS stddev FROM feature_train
