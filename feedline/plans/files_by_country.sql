SELECT list_extract(string_split(object_path, '/'), 2) AS country, list_sort(list(object_path)) AS files,
       CAST(count(*) AS BIGINT) AS n_files
FROM landing_objects
WHERE starts_with(object_path, 'landing/') AND NOT ends_with(object_path, '/')
  AND (lower(object_path) LIKE '%.xlsx' OR lower(object_path) LIKE '%.xls' OR lower(object_path) LIKE '%.xlsm')
  AND len(string_split(object_path, '/')) >= 3
GROUP BY 1
