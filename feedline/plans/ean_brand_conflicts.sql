WITH fb AS (SELECT EAN_code AS ean_code, list_sort(list(DISTINCT lower(trim(Brand)))) AS feed_brands
            FROM bronze WHERE EAN_code IS NOT NULL AND Brand IS NOT NULL GROUP BY 1),
fr AS (SELECT EAN_code AS ean_code, CAST(count(*) AS BIGINT) AS feed_rows FROM bronze WHERE EAN_code IS NOT NULL GROUP BY 1),
mb AS (SELECT ean_code, list_sort(list(DISTINCT lower(trim(brand)))) AS master_brands FROM products GROUP BY 1),
j AS (SELECT coalesce(fb.ean_code, mb.ean_code) AS ean_code, coalesce(feed_brands, []) AS feed_brands,
             coalesce(master_brands, []) AS master_brands
      FROM fb FULL OUTER JOIN mb ON fb.ean_code = mb.ean_code)
SELECT j.ean_code, j.feed_brands, j.master_brands, CAST(coalesce(fr.feed_rows, 0) AS BIGINT) AS feed_rows
FROM j LEFT JOIN fr ON j.ean_code = fr.ean_code
WHERE len(list_distinct(list_concat(j.feed_brands, j.master_brands))) >= 2
