-- Files identical, line by line, to an earlier delivered file, with the earliest such file.
WITH content AS (
  SELECT file, max(received_at) AS received_at, count(*) AS n,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM feature_csv_lines GROUP BY file
), ranked AS (
  SELECT file, received_at,
         first_value(file) OVER (PARTITION BY n, body ORDER BY received_at, file) AS original
  FROM content
)
SELECT file, original, received_at FROM ranked WHERE file <> original
