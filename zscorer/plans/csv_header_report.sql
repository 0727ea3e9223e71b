-- Each delivered file's header checked against the expected columns.
WITH h AS (
  SELECT file,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM feature_csv_lines WHERE line_no = 1
), n AS (
  SELECT file, starts_with(text, chr(65279)) AS has_bom,
         string_split(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, ',') AS names
  FROM h
)
SELECT file, split_part(file, '/', 2) AS source, has_bom,
       list_sort(list_filter(['id', 'id_job', 'feature_type_1_0', 'feature_type_1_1', 'feature_type_1_2', 'feature_type_1_3', 'feature_type_1_4', 'feature_type_1_5', 'feature_type_1_6', 'feature_type_1_7', 'feature_type_1_8', 'feature_type_1_9', 'feature_type_2_0', 'feature_type_2_1', 'feature_type_2_2', 'feature_type_2_3', 'feature_type_2_4', 'feature_type_10_0'], lambda e: NOT list_contains(names, e))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(['id', 'id_job', 'feature_type_1_0', 'feature_type_1_1', 'feature_type_1_2', 'feature_type_1_3', 'feature_type_1_4', 'feature_type_1_5', 'feature_type_1_6', 'feature_type_1_7', 'feature_type_1_8', 'feature_type_1_9', 'feature_type_2_0', 'feature_type_2_1', 'feature_type_2_2', 'feature_type_2_3', 'feature_type_2_4', 'feature_type_10_0'], x)))) AS extra,
       len(names) = 18 AND len(list_distinct(names)) = 18 AND list_has_all(names, ['id', 'id_job', 'feature_type_1_0', 'feature_type_1_1', 'feature_type_1_2', 'feature_type_1_3', 'feature_type_1_4', 'feature_type_1_5', 'feature_type_1_6', 'feature_type_1_7', 'feature_type_1_8', 'feature_type_1_9', 'feature_type_2_0', 'feature_type_2_1', 'feature_type_2_2', 'feature_type_2_3', 'feature_type_2_4', 'feature_type_10_0']) AS valid,
       names = ['id', 'id_job', 'feature_type_1_0', 'feature_type_1_1', 'feature_type_1_2', 'feature_type_1_3', 'feature_type_1_4', 'feature_type_1_5', 'feature_type_1_6', 'feature_type_1_7', 'feature_type_1_8', 'feature_type_1_9', 'feature_type_2_0', 'feature_type_2_1', 'feature_type_2_2', 'feature_type_2_3', 'feature_type_2_4', 'feature_type_10_0'] AS same_order
FROM n
