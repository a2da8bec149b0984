WITH b AS (SELECT brand_folder, CAST(count(*) AS BIGINT) AS bronze_rows,
                  CAST(count(*) FILTER (WHERE date_reported IS NULL) AS BIGINT) AS null_date_rows
           FROM bronze GROUP BY brand_folder),
w AS (SELECT brand_folder FROM (
        SELECT brand_folder, row_number() OVER (
          PARTITION BY substr(Distributor_code, 1, 3), Distributor_code, Retailer_code, Store_code, EAN_code, date_reported
          ORDER BY load_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, Brand DESC NULLS LAST,
                   Model DESC NULLS LAST, Price DESC NULLS LAST, Stock_units DESC NULLS LAST,
                   Sale_units DESC NULLS LAST, Currency DESC NULLS LAST, brand_folder DESC NULLS LAST) AS rn
        FROM bronze) WHERE rn = 1),
s AS (SELECT brand_folder, CAST(count(*) AS BIGINT) AS silver_rows FROM w GROUP BY brand_folder),
per AS (SELECT b.brand_folder, b.bronze_rows, b.null_date_rows, CAST(coalesce(s.silver_rows, 0) AS BIGINT) AS silver_rows
        FROM b LEFT JOIN s ON b.brand_folder IS NOT DISTINCT FROM s.brand_folder)
SELECT * FROM per
UNION ALL
SELECT NULL, CAST(sum(bronze_rows) AS BIGINT), CAST(sum(null_date_rows) AS BIGINT), CAST(sum(silver_rows) AS BIGINT) FROM per
