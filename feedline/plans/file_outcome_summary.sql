WITH r AS (SELECT strftime(CAST(timezone('UTC', max(created_at)) AS DATE), '%Y-%m-%d') AS d FROM landing_objects),
s AS (
  SELECT object_path AS src, size_bytes,
         CASE WHEN starts_with(object_path, 'landing/') THEN 'landing' ELSE 'transformed' END AS zone,
         string_split(object_path, '/') AS parts
  FROM landing_objects
  WHERE NOT ends_with(object_path, '/') AND (
    (starts_with(object_path, 'landing/') AND (lower(object_path) LIKE '%.xlsx' OR lower(object_path) LIKE '%.xls' OR lower(object_path) LIKE '%.xlsm'))
    OR (starts_with(object_path, 'transformed/') AND lower(object_path) LIKE '%.csv'))),
p AS (SELECT s.*, CASE WHEN len(parts) >= 3 THEN 'archive_' || zone || '/' || r.d || '/' || parts[2] || '/' || parts[-1] END AS dest FROM s, r),
o AS (SELECT zone, size_bytes,
        CASE WHEN dest IS NULL THEN 'skipped_path'
             WHEN EXISTS (SELECT 1 FROM landing_objects x WHERE x.object_path = p.dest) THEN 'skipped'
             ELSE 'moved' END AS status FROM p)
SELECT zone, status, CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes FROM o GROUP BY 1, 2
UNION ALL
SELECT 'all', 'listed', CAST(count(*) AS BIGINT), CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM o
