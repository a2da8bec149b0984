WITH d AS (
  SELECT Store_code, EAN_code, date_reported, max(Stock_units) AS stock_units FROM silver
  WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL AND Stock_units IS NOT NULL
  GROUP BY ALL),
s AS (SELECT Store_code, EAN_code, min(date_reported) AS f, max(date_reported) AS l FROM d GROUP BY ALL),
days AS (SELECT Store_code, EAN_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT x.Store_code, x.EAN_code, x.day,
       (SELECT d.stock_units FROM d WHERE d.Store_code = x.Store_code AND d.EAN_code = x.EAN_code
          AND d.date_reported <= x.day ORDER BY d.date_reported DESC LIMIT 1) AS stock_units,
       NOT EXISTS (SELECT 1 FROM d WHERE d.Store_code = x.Store_code AND d.EAN_code = x.EAN_code
          AND d.date_reported = x.day) AS filled
FROM days x
