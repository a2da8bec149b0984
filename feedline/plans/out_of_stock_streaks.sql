WITH z AS (
  SELECT Store_code, EAN_code, date_reported FROM silver
  WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL
  GROUP BY ALL HAVING max(CASE WHEN Stock_units = 0 THEN 1 ELSE 0 END) = 1),
t AS (SELECT *, date_diff('day', DATE '1970-01-01', date_reported)
                - row_number() OVER (PARTITION BY Store_code, EAN_code ORDER BY date_reported) AS g FROM z)
SELECT Store_code, EAN_code, min(date_reported) AS start_date, max(date_reported) AS end_date,
       CAST(date_diff('day', min(date_reported), max(date_reported)) + 1 AS INT) AS days
FROM t GROUP BY Store_code, EAN_code, g
