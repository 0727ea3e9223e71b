-- Ids found in more than one row of a table, and whether all those rows are equal.
SELECT 'feature_train' AS table_name, id, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM feature_train AS t GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'feature_test' AS table_name, id, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM feature_test AS t GROUP BY id HAVING count(*) > 1
