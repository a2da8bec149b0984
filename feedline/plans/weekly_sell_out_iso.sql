SELECT CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
       Market_code, lower(trim(Brand)) AS brand,
       CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value,
       CAST(count(DISTINCT date_reported) AS BIGINT) AS days
FROM silver WHERE date_reported IS NOT NULL
GROUP BY ALL
