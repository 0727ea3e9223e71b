-- NULLs, NaNs, infinities and the finite range of every feature of both tables.
SELECT 'feature_train' AS table_name, 'feature_type_1_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_0::DOUBLE) THEN feature_type_1_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_0::DOUBLE) THEN feature_type_1_0::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_1' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_1 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_1::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_1::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_1::DOUBLE) THEN feature_type_1_1::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_1::DOUBLE) THEN feature_type_1_1::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_2' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_2 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_2::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_2::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_2::DOUBLE) THEN feature_type_1_2::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_2::DOUBLE) THEN feature_type_1_2::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_3' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_3 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_3::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_3::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_3::DOUBLE) THEN feature_type_1_3::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_3::DOUBLE) THEN feature_type_1_3::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_4' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_4 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_4::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_4::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_4::DOUBLE) THEN feature_type_1_4::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_4::DOUBLE) THEN feature_type_1_4::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_5' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_5 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_5::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_5::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_5::DOUBLE) THEN feature_type_1_5::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_5::DOUBLE) THEN feature_type_1_5::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_6' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_6 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_6::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_6::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_6::DOUBLE) THEN feature_type_1_6::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_6::DOUBLE) THEN feature_type_1_6::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_7' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_7 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_7::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_7::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_7::DOUBLE) THEN feature_type_1_7::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_7::DOUBLE) THEN feature_type_1_7::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_8' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_8 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_8::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_8::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_8::DOUBLE) THEN feature_type_1_8::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_8::DOUBLE) THEN feature_type_1_8::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_1_9' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_9 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_9::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_9::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_9::DOUBLE) THEN feature_type_1_9::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_9::DOUBLE) THEN feature_type_1_9::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_2_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_0::DOUBLE) THEN feature_type_2_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_0::DOUBLE) THEN feature_type_2_0::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_2_1' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_1 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_1::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_1::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_1::DOUBLE) THEN feature_type_2_1::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_1::DOUBLE) THEN feature_type_2_1::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_2_2' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_2 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_2::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_2::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_2::DOUBLE) THEN feature_type_2_2::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_2::DOUBLE) THEN feature_type_2_2::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_2_3' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_3 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_3::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_3::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_3::DOUBLE) THEN feature_type_2_3::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_3::DOUBLE) THEN feature_type_2_3::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_2_4' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_4 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_4::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_4::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_4::DOUBLE) THEN feature_type_2_4::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_4::DOUBLE) THEN feature_type_2_4::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_train' AS table_name, 'feature_type_10_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_10_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_10_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_10_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_10_0::DOUBLE) THEN feature_type_10_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_10_0::DOUBLE) THEN feature_type_10_0::DOUBLE END) AS max_value FROM feature_train
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_0::DOUBLE) THEN feature_type_1_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_0::DOUBLE) THEN feature_type_1_0::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_1' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_1 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_1::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_1::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_1::DOUBLE) THEN feature_type_1_1::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_1::DOUBLE) THEN feature_type_1_1::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_2' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_2 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_2::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_2::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_2::DOUBLE) THEN feature_type_1_2::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_2::DOUBLE) THEN feature_type_1_2::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_3' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_3 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_3::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_3::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_3::DOUBLE) THEN feature_type_1_3::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_3::DOUBLE) THEN feature_type_1_3::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_4' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_4 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_4::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_4::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_4::DOUBLE) THEN feature_type_1_4::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_4::DOUBLE) THEN feature_type_1_4::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_5' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_5 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_5::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_5::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_5::DOUBLE) THEN feature_type_1_5::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_5::DOUBLE) THEN feature_type_1_5::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_6' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_6 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_6::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_6::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_6::DOUBLE) THEN feature_type_1_6::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_6::DOUBLE) THEN feature_type_1_6::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_7' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_7 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_7::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_7::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_7::DOUBLE) THEN feature_type_1_7::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_7::DOUBLE) THEN feature_type_1_7::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_8' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_8 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_8::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_8::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_8::DOUBLE) THEN feature_type_1_8::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_8::DOUBLE) THEN feature_type_1_8::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_1_9' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_1_9 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_1_9::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_1_9::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_1_9::DOUBLE) THEN feature_type_1_9::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_1_9::DOUBLE) THEN feature_type_1_9::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_2_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_0::DOUBLE) THEN feature_type_2_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_0::DOUBLE) THEN feature_type_2_0::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_2_1' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_1 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_1::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_1::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_1::DOUBLE) THEN feature_type_2_1::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_1::DOUBLE) THEN feature_type_2_1::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_2_2' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_2 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_2::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_2::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_2::DOUBLE) THEN feature_type_2_2::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_2::DOUBLE) THEN feature_type_2_2::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_2_3' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_3 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_3::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_3::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_3::DOUBLE) THEN feature_type_2_3::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_3::DOUBLE) THEN feature_type_2_3::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_2_4' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_2_4 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_2_4::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_2_4::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_2_4::DOUBLE) THEN feature_type_2_4::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_2_4::DOUBLE) THEN feature_type_2_4::DOUBLE END) AS max_value FROM feature_test
UNION ALL
SELECT 'feature_test' AS table_name, 'feature_type_10_0' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE feature_type_10_0 IS NULL) AS n_null, count(*) FILTER (WHERE isnan(feature_type_10_0::DOUBLE)) AS n_nan, count(*) FILTER (WHERE isinf(feature_type_10_0::DOUBLE)) AS n_inf, min(CASE WHEN isfinite(feature_type_10_0::DOUBLE) THEN feature_type_10_0::DOUBLE END) AS min_value, max(CASE WHEN isfinite(feature_type_10_0::DOUBLE) THEN feature_type_10_0::DOUBLE END) AS max_value FROM feature_test
