WITH r AS (
  SELECT Distributor_code, CAST(date_trunc('month', date_reported) AS DATE) AS month, Retailer_code,
         CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(value) OVER (PARTITION BY Distributor_code, month) AS total FROM r)
SELECT Distributor_code, month, CAST(any_value(total) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS retailers,
       max(value) / any_value(total) AS top_share, sum((value / total) ^ 2) AS hhi
FROM t WHERE total > 0 GROUP BY Distributor_code, month
