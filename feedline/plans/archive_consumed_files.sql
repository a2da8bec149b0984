WITH r AS (SELECT strftime(CAST(timezone('UTC', max(created_at)) AS DATE), '%Y-%m-%d') AS d FROM landing_objects),
s AS (
  SELECT object_path AS src,
         CASE WHEN starts_with(object_path, 'landing/') THEN 'landing' ELSE 'transformed' END AS zone,
         string_split(object_path, '/') AS parts
  FROM landing_objects
  WHERE NOT ends_with(object_path, '/') AND (
    (starts_with(object_path, 'landing/') AND (lower(object_path) LIKE '%.xlsx' OR lower(object_path) LIKE '%.xls' OR lower(object_path) LIKE '%.xlsm'))
    OR (starts_with(object_path, 'transformed/') AND lower(object_path) LIKE '%.csv')))
SELECT src, zone,
       CASE WHEN len(parts) >= 3 THEN 'archive_' || zone || '/' || r.d || '/' || parts[2] || '/' || parts[-1] END AS dest,
       CASE WHEN len(parts) < 3 THEN 'skipped_path' ELSE 'moved' END AS status
FROM s, r
