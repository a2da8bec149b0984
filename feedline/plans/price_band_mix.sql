SELECT Market_code, CAST(isoyear(date_reported) AS INT) AS iso_year, CAST(week(date_reported) AS INT) AS iso_week,
       CASE WHEN Price >= 100000 THEN 'p1' WHEN Price >= 50000 THEN 'p2' WHEN Price >= 25000 THEN 'p3'
            WHEN Price >= 15000 THEN 'p4' ELSE 'p5' END AS band,
       CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(Sale_units AS BIGINT) * Price), 0) AS BIGINT) AS value
FROM silver WHERE date_reported IS NOT NULL AND Price IS NOT NULL
GROUP BY ALL
