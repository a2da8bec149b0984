WITH d AS (
  SELECT Store_code, EAN_code, date_reported, Stock_units, Sale_units FROM (
    SELECT *, row_number() OVER (PARTITION BY Store_code, EAN_code, date_reported
                                 ORDER BY Stock_units DESC, Sale_units DESC) AS rn
    FROM silver WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL
      AND Stock_units IS NOT NULL AND Sale_units IS NOT NULL) WHERE rn = 1)
SELECT a.Store_code, a.EAN_code, a.date_reported,
       TRY_CAST(CAST(a.Stock_units AS BIGINT) - b.Stock_units + a.Sale_units AS INT) AS receipts,
       TRY_CAST(CAST(a.Stock_units AS BIGINT) - b.Stock_units + a.Sale_units AS INT) < 0 AS negative
FROM d a JOIN d b ON a.Store_code = b.Store_code AND a.EAN_code = b.EAN_code
  AND b.date_reported = a.date_reported - INTERVAL 1 DAY
