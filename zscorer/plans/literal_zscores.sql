-- feature_type_1_0 scored against mean 420 and deviation 95.
SELECT id, CAST((feature_type_1_0::DOUBLE - 420.0) / 95.0 AS FLOAT) AS z
FROM feature_test
