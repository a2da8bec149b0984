WITH w AS (
  SELECT CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
         Market_code, lower(trim(Brand)) AS brand,
         CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL)
SELECT iso_year, iso_week, Market_code, brand, units, value,
       CASE WHEN sum(units) OVER m <> 0 THEN units / sum(units) OVER m END AS unit_share,
       CASE WHEN sum(value) OVER m <> 0 THEN value / sum(value) OVER m END AS value_share
FROM w WINDOW m AS (PARTITION BY iso_year, iso_week, Market_code)
