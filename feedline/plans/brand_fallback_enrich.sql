WITH m AS (SELECT ean_code, CASE WHEN count(DISTINCT brand) = 1 THEN max(brand) END AS master_brand
           FROM products GROUP BY ean_code)
SELECT s.Market_code, s.Distributor_code, s.Retailer_code, s.Store_code, s.EAN_code, s.date_reported,
       s.Brand, m.master_brand,
       coalesce(CASE WHEN length(trim(s.Brand)) > 0 THEN s.Brand END, m.master_brand) AS resolved_brand
FROM silver s LEFT JOIN m ON s.EAN_code = m.ean_code
