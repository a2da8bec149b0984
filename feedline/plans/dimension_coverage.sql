SELECT 'market' AS dimension, coalesce(Market_code, 'null') AS missing_key, CAST(count(*) AS BIGINT) AS rows
FROM silver f WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_code3 = f.Market_code) GROUP BY 2
UNION ALL
SELECT 'calendar', coalesce(strftime(date_reported, '%Y%m%d'), 'null'), CAST(count(*) AS BIGINT)
FROM silver f WHERE NOT EXISTS (SELECT 1 FROM calendar_days d
                                WHERE d.date_code = CAST(strftime(f.date_reported, '%Y%m%d') AS INTEGER)) GROUP BY 2
UNION ALL
SELECT 'product', coalesce(Brand, 'null') || '|' || coalesce(CAST(EAN_code AS VARCHAR), 'null'), CAST(count(*) AS BIGINT)
FROM silver f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.brand = f.Brand AND p.ean_code = f.EAN_code) GROUP BY 2
UNION ALL
SELECT 'customer', coalesce(Store_code, 'null'), CAST(count(*) AS BIGINT)
FROM silver f WHERE NOT EXISTS (SELECT 1 FROM stores c WHERE c.store_code = f.Store_code) GROUP BY 2
