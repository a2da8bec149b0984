WITH f AS (
  SELECT file_path, min(received_at) AS received_at,
         regexp_extract(file_path, '[^/]*$') AS file_name
  FROM report_lines GROUP BY file_path),
d AS (SELECT *, CASE WHEN regexp_full_match(split_part(regexp_extract(file_name, '[^_]*$'), '.', 1), '[0-9]{8}')
                     THEN TRY_CAST(try_strptime(split_part(regexp_extract(file_name, '[^_]*$'), '.', 1), '%Y%m%d') AS DATE) END AS date_reported,
             CASE WHEN strpos(file_name, '_') > 0 THEN regexp_extract(file_name, '^(.*)_', 1) END AS distributor
      FROM f),
x AS (SELECT distributor,
             CAST(trunc((epoch_us(received_at) - (date_diff('day', DATE '1970-01-01', date_reported) + 1) * 86400000000) / 60000000.0) AS BIGINT) AS delay
      FROM d WHERE date_reported IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY distributor ORDER BY delay) AS pos, count(*) OVER (PARTITION BY distributor) AS n FROM x)
SELECT distributor, CAST(count(*) AS BIGINT) AS files, min(delay) AS min_delay,
       max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN delay END) AS median_delay,
       max(delay) AS max_delay, CAST(count(*) FILTER (WHERE delay > 1440) AS BIGINT) AS late_files
FROM o GROUP BY distributor
