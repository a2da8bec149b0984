WITH d AS (
  SELECT Market_code, lower(trim(Brand)) AS brand, CAST(isoyear(date_reported) AS INT) AS iso_year,
         CAST(week(date_reported) AS INT) AS iso_week, date_reported,
         sum(Sale_units) AS u, sum(Stock_units) AS st
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL),
w AS (SELECT Market_code, brand, iso_year, iso_week, CAST(coalesce(sum(u), 0) AS BIGINT) AS units,
             max(date_reported) AS end_date, CAST(coalesce(arg_max(st, date_reported), 0) AS BIGINT) AS end_stock
      FROM d GROUP BY ALL)
SELECT *, CASE WHEN units + end_stock <> 0 THEN units / (units + end_stock) END AS sell_through FROM w
