SELECT Store_code, CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
       CAST(count(DISTINCT EAN_code) AS BIGINT) AS products,
       CAST(count(DISTINCT lower(trim(Brand))) AS BIGINT) AS brands,
       CAST(count(DISTINCT date_reported) AS BIGINT) AS days,
       CAST(count(DISTINCT CASE WHEN Stock_units > 0 THEN EAN_code END) AS BIGINT) AS in_stock_products
FROM silver WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL
GROUP BY ALL
