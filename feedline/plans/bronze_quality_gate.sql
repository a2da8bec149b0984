WITH d AS (
  SELECT file_path, load_timestamp AS received_at, date_reported, brand_folder,
         regexp_replace(file_name, '_[^_]*$', '') AS sender,
         count(*) AS lines, count(*) FILTER (Distributor_code IS NULL OR EAN_code IS NULL) AS null_key_lines
  FROM typed_lines GROUP BY ALL),
u AS (
  SELECT d.*, (SELECT avg(e.lines) FROM d e WHERE e.received_at < d.received_at AND e.sender = d.sender
                 AND e.brand_folder IS NOT DISTINCT FROM d.brand_folder) AS usual_lines
  FROM d),
r AS (
  SELECT *, list_filter([CASE WHEN date_reported IS NULL THEN 'no_date' END,
                         CASE WHEN lines < 0.5 * usual_lines THEN 'few_lines' END,
                         CASE WHEN null_key_lines > 0.05 * lines THEN 'null_keys' END], lambda x: x IS NOT NULL) AS reasons
  FROM u)
SELECT file_path, received_at, date_reported, lines, null_key_lines, usual_lines, reasons, len(reasons) = 0 AS accepted
FROM r
