WITH g AS (
  SELECT Store_code, EAN_code, min(date_reported) AS first_date, max(date_reported) AS last_date,
         CAST(count(DISTINCT date_reported) AS BIGINT) AS report_days
  FROM silver WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL
  GROUP BY ALL),
s AS (SELECT *, min(first_date) OVER (PARTITION BY Store_code) AS sf, max(last_date) OVER (PARTITION BY Store_code) AS sl FROM g)
SELECT Store_code, EAN_code, first_date, last_date, report_days,
       CASE WHEN first_date > sf AND last_date < sl THEN 'both' WHEN first_date > sf THEN 'new'
            WHEN last_date < sl THEN 'dropped' ELSE 'steady' END AS status
FROM s
