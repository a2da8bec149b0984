WITH g AS (
  SELECT Market_code, CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
         EAN_code, lower(trim(Brand)) AS brand, max(Model) AS model,
         CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units
  FROM silver WHERE date_reported IS NOT NULL AND EAN_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Market_code, iso_year, iso_week ORDER BY units DESC) AS INT) AS rank FROM g)
SELECT Market_code, iso_year, iso_week, EAN_code, brand, model, units, rank FROM r WHERE rank <= 10
