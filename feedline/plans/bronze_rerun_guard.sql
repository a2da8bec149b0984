WITH p AS (SELECT max(received_at) - INTERVAL 1 DAY AS p FROM report_lines),
o AS (SELECT object_path, created_at FROM landing_objects, p
      WHERE starts_with(object_path, 'transformed/') AND ends_with(object_path, '.csv') AND created_at < p.p),
d AS (SELECT file_path, received_at, CAST(count(*) AS BIGINT) AS rows FROM report_lines, p WHERE received_at < p.p GROUP BY 1, 2),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC) AS rn FROM d) WHERE rn = 1)
SELECT o.object_path, o.created_at, l.rows FROM o JOIN l ON o.object_path = l.file_path
