-- Exact distinct counts; the estimate must lie within 6% of these (exact at 100 or fewer).
SELECT substr(Distributor_code, 1, 3) AS market, date_reported, CAST(count(DISTINCT Store_code) AS BIGINT) AS stores
FROM bronze WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL GROUP BY ALL
