WITH g AS (
  SELECT Market_code, CAST(date_trunc('month', date_reported) AS DATE) AS month, Distributor_code,
         CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
  FROM silver WHERE date_reported IS NOT NULL GROUP BY ALL)
SELECT Market_code, month, Distributor_code, value,
       CAST(dense_rank() OVER (PARTITION BY Market_code, month ORDER BY value DESC) AS INT) AS dense_rank,
       CASE WHEN sum(value) OVER (PARTITION BY Market_code, month) <> 0
            THEN value / sum(value) OVER (PARTITION BY Market_code, month) END AS share
FROM g
