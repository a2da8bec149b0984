WITH old_bronze AS (SELECT * FROM bronze WHERE load_timestamp < TIMESTAMPTZ '2027-01-05 00:00:00+00'),
old_silver AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT
    substr(Distributor_code, 1, 3) AS Market_code,
    Brand, Model, Distributor_code, Retailer_code, Store_code, EAN_code, Currency,
    Price, Stock_units, Sale_units, date_reported, file_name, load_timestamp,
    row_number() OVER (
      PARTITION BY substr(Distributor_code, 1, 3), Distributor_code, Retailer_code, Store_code, EAN_code, date_reported
      ORDER BY load_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, Brand DESC NULLS LAST,
               Model DESC NULLS LAST, Price DESC NULLS LAST, Stock_units DESC NULLS LAST,
               Sale_units DESC NULLS LAST, Currency DESC NULLS LAST) AS rn
  FROM old_bronze
) WHERE rn = 1),
s AS (
  SELECT *, 1 AS published FROM old_silver UNION ALL SELECT *, 0 AS published FROM silver),
o AS (
  SELECT date_reported, Market_code, lower(trim(Brand)) AS brand, Distributor_code,
         coalesce(sum(Sale_units) FILTER (published = 1), 0) AS pu, coalesce(sum(Sale_units) FILTER (published = 0), 0) AS u,
         coalesce(sum(CAST(Sale_units AS BIGINT) * Price) FILTER (published = 1), 0) AS pv,
         coalesce(sum(CAST(Sale_units AS BIGINT) * Price) FILTER (published = 0), 0) AS v
  FROM s WHERE date_reported IS NOT NULL GROUP BY ALL),
b AS (
  SELECT date_reported, Market_code, brand, CAST(sum(pu) AS BIGINT) AS published_units, CAST(sum(u) AS BIGINT) AS units,
         CAST(sum(pv) AS BIGINT) AS published_value, CAST(sum(v) AS BIGINT) AS value,
         coalesce(list_sort(list(Distributor_code) FILTER (Distributor_code IS NOT NULL AND (pu <> u OR pv <> v))), []) AS distributors
  FROM o GROUP BY ALL)
SELECT * FROM b
WHERE (published_units <> units OR published_value <> value)
  AND EXISTS (SELECT 1 FROM old_silver p WHERE p.date_reported = b.date_reported AND p.Market_code IS NOT DISTINCT FROM b.Market_code)
