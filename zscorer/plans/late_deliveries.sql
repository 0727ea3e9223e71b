-- Files received after the export date named in their path, with the days late.
WITH f AS (
  SELECT file, max(received_at) AS received_at FROM feature_csv_lines GROUP BY file
), d AS (
  SELECT file, split_part(file, '/', 2) AS source,
         TRY_CAST(split_part(file, '/', 3) AS DATE) AS export_date, received_at,
         CAST(timezone('UTC', received_at) AS DATE) AS received_date
  FROM f
)
SELECT file, source, export_date, received_at, CAST(received_date - export_date AS INTEGER) AS days_late
FROM d WHERE received_date > export_date
