WITH d AS (SELECT file_path, received_at, CAST(sum(copies) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_lines
      FROM (SELECT file_path, received_at, Brand, Model, Price, Distributor_code, Retailer_code, Store_code, EAN_code,
                   Currency, Stock_units, Sale_units, count(*) AS copies FROM report_lines GROUP BY ALL) GROUP BY 1, 2)
SELECT file_path, received_at, lines, distinct_lines, lines - distinct_lines AS extra_copies FROM d
WHERE lines > distinct_lines
