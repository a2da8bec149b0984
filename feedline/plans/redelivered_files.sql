WITH dv AS (SELECT DISTINCT file_path, received_at FROM report_lines),
rk AS (SELECT *, dense_rank() OVER (PARTITION BY file_path ORDER BY received_at DESC) AS r,
              count(*) OVER (PARTITION BY file_path) AS deliveries,
              min(received_at) OVER (PARTITION BY file_path) AS first_at,
              max(received_at) OVER (PARTITION BY file_path) AS last_at FROM dv),
m AS (SELECT * FROM rk WHERE deliveries >= 2 AND r <= 2),
ln AS (SELECT l.file_path, m.r, l.Store_code, l.EAN_code, l.Brand,
              to_json({'Price': l.Price, 'Stock_units': l.Stock_units, 'Sale_units': l.Sale_units}) AS v
       FROM report_lines l JOIN m ON l.file_path = m.file_path AND l.received_at = m.received_at),
k AS (SELECT file_path, Store_code, EAN_code, Brand,
             list_sort(list(DISTINCT v) FILTER (WHERE r = 1)) AS lv, list_sort(list(DISTINCT v) FILTER (WHERE r = 2)) AS pv,
             bool_or(r = 1) AS il, bool_or(r = 2) AS ip
      FROM ln GROUP BY ALL),
c AS (SELECT file_path,
             count(*) FILTER (WHERE il AND ip AND lv IS DISTINCT FROM pv) AS changed,
             count(*) FILTER (WHERE il AND NOT ip) AS added,
             count(*) FILTER (WHERE ip AND NOT il) AS removed FROM k GROUP BY 1),
f AS (SELECT file_path, any_value(deliveries) AS deliveries, any_value(first_at) AS first_at, any_value(last_at) AS last_at
      FROM m GROUP BY 1)
SELECT f.file_path, CAST(f.deliveries AS BIGINT) AS deliveries, f.first_at, f.last_at,
       CAST(coalesce(c.changed, 0) AS BIGINT) AS changed, CAST(coalesce(c.added, 0) AS BIGINT) AS added,
       CAST(coalesce(c.removed, 0) AS BIGINT) AS removed
FROM f LEFT JOIN c USING (file_path)
