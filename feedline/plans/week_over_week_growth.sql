WITH w AS (
  SELECT CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
         Market_code, lower(trim(Brand)) AS brand, min(CAST(date_trunc('week', date_reported) AS DATE)) AS monday,
         CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL)
SELECT a.iso_year, a.iso_week, a.Market_code, a.brand,
       a.units, p.units AS prev_units, CASE WHEN p.units <> 0 THEN a.units / p.units - 1 END AS unit_growth,
       a.value, p.value AS prev_value, CASE WHEN p.value <> 0 THEN a.value / p.value - 1 END AS value_growth
FROM w a LEFT JOIN w p ON a.Market_code IS NOT DISTINCT FROM p.Market_code
  AND a.brand IS NOT DISTINCT FROM p.brand AND p.monday = a.monday - INTERVAL 7 DAY
