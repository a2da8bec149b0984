WITH d AS (
  SELECT file_path, received_at, CAST(count(*) AS BIGINT) AS lines,
         CASE WHEN regexp_full_match(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '[0-9]{8}')
              THEN TRY_CAST(try_strptime(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '%Y%m%d') AS DATE) END AS date_reported
  FROM report_lines GROUP BY 1, 2)
SELECT file_path, received_at, date_reported,
       CAST((epoch_us(received_at) - (date_diff('day', DATE '1970-01-01', date_reported) + 1) * 86400000000) // 3600000000 AS BIGINT) AS hours_late,
       lines
FROM d WHERE date_reported IS NOT NULL
  AND epoch_us(received_at) - date_diff('day', DATE '1970-01-01', date_reported) * 86400000000 > 48 * 3600000000
