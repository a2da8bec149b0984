WITH g AS (
  SELECT f.Market_code, CAST(isoyear(f.date_reported) AS INT) AS iso_year, CAST(week(f.date_reported) AS INT) AS iso_week,
         coalesce(c.channel_mode, 'unknown') AS channel,
         CAST(coalesce(sum(CAST(f.Sale_units AS BIGINT) * f.Price), 0) AS BIGINT) AS value
  FROM silver f LEFT JOIN stores c ON f.Store_code = c.store_code
  WHERE f.date_reported IS NOT NULL GROUP BY ALL)
SELECT Market_code, iso_year, iso_week, channel, value,
       CASE WHEN sum(value) OVER m <> 0 THEN value / sum(value) OVER m END AS share
FROM g WINDOW m AS (PARTITION BY Market_code, iso_year, iso_week)
