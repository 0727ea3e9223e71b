-- Per delivered file: lines loaded, rejected and skipped.
WITH raw AS (
  SELECT file, line_no, line, received_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM feature_csv_lines
), hdr AS (
  SELECT file,
         string_split(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, ',') AS names
  FROM raw WHERE line_no = 1
), good_hdr AS (
  SELECT file, names FROM hdr
  WHERE len(names) = 18 AND len(list_distinct(names)) = 18 AND list_has_all(names, ['id', 'id_job', 'feature_type_1_0', 'feature_type_1_1', 'feature_type_1_2', 'feature_type_1_3', 'feature_type_1_4', 'feature_type_1_5', 'feature_type_1_6', 'feature_type_1_7', 'feature_type_1_8', 'feature_type_1_9', 'feature_type_2_0', 'feature_type_2_1', 'feature_type_2_2', 'feature_type_2_3', 'feature_type_2_4', 'feature_type_10_0'])
), body AS (
  SELECT r.file, r.line_no, r.received_at, r.line, r.text, h.names,
         string_split(r.text, ',') AS f,
         r.text = '' OR r.text = array_to_string(h.names, ',') AS skipped
  FROM raw AS r JOIN good_hdr AS h USING (file)
  WHERE r.line_no > 1
), cleaned AS (
  SELECT *, list_transform(f, lambda x: nullif(
           CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END, '')) AS c
  FROM body WHERE NOT skipped
), fields AS (
  SELECT file, line_no, received_at, line, len(f) AS n_fields,
         c[list_position(names, 'id')] AS v_id,
         c[list_position(names, 'id_job')] AS v_id_job,
         c[list_position(names, 'feature_type_1_0')] AS v_feature_type_1_0,
         c[list_position(names, 'feature_type_1_1')] AS v_feature_type_1_1,
         c[list_position(names, 'feature_type_1_2')] AS v_feature_type_1_2,
         c[list_position(names, 'feature_type_1_3')] AS v_feature_type_1_3,
         c[list_position(names, 'feature_type_1_4')] AS v_feature_type_1_4,
         c[list_position(names, 'feature_type_1_5')] AS v_feature_type_1_5,
         c[list_position(names, 'feature_type_1_6')] AS v_feature_type_1_6,
         c[list_position(names, 'feature_type_1_7')] AS v_feature_type_1_7,
         c[list_position(names, 'feature_type_1_8')] AS v_feature_type_1_8,
         c[list_position(names, 'feature_type_1_9')] AS v_feature_type_1_9,
         c[list_position(names, 'feature_type_2_0')] AS v_feature_type_2_0,
         c[list_position(names, 'feature_type_2_1')] AS v_feature_type_2_1,
         c[list_position(names, 'feature_type_2_2')] AS v_feature_type_2_2,
         c[list_position(names, 'feature_type_2_3')] AS v_feature_type_2_3,
         c[list_position(names, 'feature_type_2_4')] AS v_feature_type_2_4,
         c[list_position(names, 'feature_type_10_0')] AS v_feature_type_10_0
  FROM cleaned
), checked AS (
  SELECT *, n_fields = 18 AND (regexp_full_match(v_id, '[+-]?[0-9]+') AND TRY_CAST(v_id AS BIGINT) IS NOT NULL)
             AND (v_id_job IS NULL OR regexp_full_match(v_id_job, '[+-]?[0-9]{1,20}'))
             AND (v_feature_type_1_0 IS NULL OR (regexp_full_match(v_feature_type_1_0, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_0 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_1 IS NULL OR (regexp_full_match(v_feature_type_1_1, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_1 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_2 IS NULL OR (regexp_full_match(v_feature_type_1_2, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_2 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_3 IS NULL OR (regexp_full_match(v_feature_type_1_3, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_3 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_4 IS NULL OR (regexp_full_match(v_feature_type_1_4, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_4 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_5 IS NULL OR (regexp_full_match(v_feature_type_1_5, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_5 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_6 IS NULL OR (regexp_full_match(v_feature_type_1_6, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_6 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_7 IS NULL OR (regexp_full_match(v_feature_type_1_7, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_7 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_8 IS NULL OR (regexp_full_match(v_feature_type_1_8, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_8 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_1_9 IS NULL OR (regexp_full_match(v_feature_type_1_9, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_1_9 AS INTEGER) IS NOT NULL))
             AND (v_feature_type_2_0 IS NULL OR lower(v_feature_type_2_0) IN ('nan', 'inf', '-inf') OR regexp_full_match(v_feature_type_2_0, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             AND (v_feature_type_2_1 IS NULL OR lower(v_feature_type_2_1) IN ('nan', 'inf', '-inf') OR regexp_full_match(v_feature_type_2_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             AND (v_feature_type_2_2 IS NULL OR lower(v_feature_type_2_2) IN ('nan', 'inf', '-inf') OR regexp_full_match(v_feature_type_2_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             AND (v_feature_type_2_3 IS NULL OR lower(v_feature_type_2_3) IN ('nan', 'inf', '-inf') OR regexp_full_match(v_feature_type_2_3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             AND (v_feature_type_2_4 IS NULL OR lower(v_feature_type_2_4) IN ('nan', 'inf', '-inf') OR regexp_full_match(v_feature_type_2_4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
             AND (v_feature_type_10_0 IS NULL OR (regexp_full_match(v_feature_type_10_0, '[+-]?[0-9]+') AND TRY_CAST(v_feature_type_10_0 AS INTEGER) IS NOT NULL)) AS good
  FROM fields
), per_line AS (
  SELECT r.file, r.received_at,
         CASE WHEN g.file IS NULL THEN 'rejected'
              WHEN r.line_no = 1 THEN 'header'
              WHEN b.skipped THEN 'skipped'
              WHEN j.good THEN 'good'
              ELSE 'rejected' END AS status
  FROM raw AS r
  LEFT JOIN good_hdr AS g USING (file)
  LEFT JOIN body AS b ON b.file = r.file AND b.line_no = r.line_no
  LEFT JOIN checked AS j ON j.file = r.file AND j.line_no = r.line_no
)
SELECT file, split_part(file, '/', 2) AS source, max(received_at) AS received_at,
       count(*) AS total_lines,
       count(*) FILTER (WHERE status = 'good') AS good_lines,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_lines,
       count(*) FILTER (WHERE status = 'skipped') AS skipped_lines
FROM per_line GROUP BY file
