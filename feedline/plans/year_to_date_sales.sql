WITH d AS (
  SELECT Market_code, lower(trim(Brand)) AS brand, date_reported,
         CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL)
SELECT Market_code, brand, date_reported, units, value,
       CAST(sum(units) OVER y AS BIGINT) AS ytd_units, CAST(sum(value) OVER y AS BIGINT) AS ytd_value
FROM d WINDOW y AS (PARTITION BY Market_code, brand, year(date_reported) ORDER BY date_reported
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
