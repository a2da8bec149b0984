SELECT object_path AS path, regexp_extract(object_path, '[^/]*$') AS file_name,
       CAST(len(string_split(object_path, '/')) AS INT) AS depth, size_bytes, created_at
FROM landing_objects
WHERE starts_with(object_path, 'landing/') AND NOT ends_with(object_path, '/')
  AND (lower(object_path) LIKE '%.xlsx' OR lower(object_path) LIKE '%.xls' OR lower(object_path) LIKE '%.xlsm')
