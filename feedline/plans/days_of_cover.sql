WITH pos AS (
  SELECT Store_code, EAN_code, date_reported AS last_date, Stock_units AS stock_units
  FROM (SELECT *, row_number() OVER (PARTITION BY Store_code, EAN_code
          ORDER BY date_reported DESC, Distributor_code DESC NULLS LAST, Retailer_code DESC NULLS LAST,
                   Brand DESC NULLS LAST) AS rn
        FROM silver WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL)
  WHERE rn = 1),
d AS (SELECT Store_code, EAN_code, date_reported, sum(Sale_units) AS units
      FROM silver WHERE date_reported IS NOT NULL AND Store_code IS NOT NULL AND EAN_code IS NOT NULL
      GROUP BY ALL),
r AS (SELECT p.Store_code, p.EAN_code, CAST(coalesce(sum(d.units), 0) AS BIGINT) AS units_7d
      FROM pos p JOIN d ON d.Store_code = p.Store_code AND d.EAN_code = p.EAN_code
        AND d.date_reported BETWEEN p.last_date - INTERVAL 6 DAY AND p.last_date
      GROUP BY ALL),
j AS (SELECT p.*, r.units_7d,
             CASE WHEN r.units_7d / 7.0 <> 0 THEN p.stock_units / (r.units_7d / 7.0) END AS days_of_cover
      FROM pos p LEFT JOIN r USING (Store_code, EAN_code))
SELECT Store_code, EAN_code, last_date, stock_units, units_7d, days_of_cover,
       CASE WHEN stock_units IS NULL THEN NULL WHEN stock_units = 0 THEN 'out'
            WHEN days_of_cover < 7 THEN 'low' ELSE 'ok' END AS status
FROM j
