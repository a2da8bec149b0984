SELECT f.Market_code, d.month_year, d.quarter_year,
       CAST(coalesce(sum(f.Sale_units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(f.Sale_units AS BIGINT) * f.Price), 0) AS BIGINT) AS value
FROM silver f
LEFT JOIN calendar_days d ON CAST(strftime(f.date_reported, '%Y%m%d') AS INTEGER) = d.date_code
GROUP BY ALL
