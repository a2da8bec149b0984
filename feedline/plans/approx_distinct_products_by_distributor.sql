-- Exact distinct counts; the estimate must lie within 6% of these.
SELECT Distributor_code, CAST(count(DISTINCT EAN_code) AS BIGINT) AS products
FROM bronze WHERE EAN_code IS NOT NULL GROUP BY ALL
