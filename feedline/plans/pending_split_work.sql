WITH wb AS (
  SELECT object_path AS workbook_path,
         regexp_replace(regexp_extract(object_path, '[^/]*$'), '\.(xlsx|xls|xlsm)$', '.csv', 'i') AS csv_name
  FROM landing_objects
  WHERE starts_with(object_path, 'landing/') AND NOT ends_with(object_path, '/')
    AND (lower(object_path) LIKE '%.xlsx' OR lower(object_path) LIKE '%.xls' OR lower(object_path) LIKE '%.xlsm')
    AND len(string_split(object_path, '/')) >= 3),
sh AS (SELECT * FROM (VALUES ('Norvik', 'norvik'), ('Talmo', 'talmo'), ('Qerra', 'qerra'), ('Ubiqo', 'ubiqo'),
                             ('Lumen8', 'lumen8'), ('Savo', 'savo')) t(sheet, folder))
SELECT wb.workbook_path, sh.sheet, 'transformed/' || sh.folder || '/' || wb.csv_name AS dest FROM wb, sh
WHERE NOT EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_path = 'transformed/' || sh.folder || '/' || wb.csv_name)
