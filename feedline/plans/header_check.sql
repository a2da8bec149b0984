WITH o AS (
  SELECT object_path AS path, header_line,
         CASE WHEN header_line IS NOT NULL THEN list_transform(string_split(header_line, ','), lambda x: trim(x)) END AS names,
         ['Brand', 'Model', 'Price', 'Distributor_code', 'Retailer_code', 'Store_code', 'EAN_code', 'Currency',
          'Stock_units', 'Sale_units'] AS expected
  FROM landing_objects WHERE starts_with(object_path, 'transformed/') AND lower(object_path) LIKE '%.csv'),
c AS (SELECT path,
        CASE WHEN names IS NULL THEN expected ELSE list_filter(expected, lambda e: NOT list_contains(names, e)) END AS missing,
        CASE WHEN names IS NULL THEN [] ELSE list_filter(names, lambda n, i: NOT list_contains(expected, n) AND list_position(names, n) = i) END AS extra,
        coalesce(names IS NOT NULL AND list_sort(list_distinct(names)) = list_sort(expected) AND names <> expected, false) AS reordered
      FROM o)
SELECT path,
       CASE WHEN len(missing) > 0 THEN 'missing' WHEN len(extra) > 0 THEN 'extra' WHEN reordered THEN 'reordered' ELSE 'ok' END AS status,
       missing, extra, reordered
FROM c
