WITH r AS (
  SELECT *, substr(Distributor_code, 1, 3) AS Market_code, row_number() OVER w AS place,
         first_value(file_path) OVER w AS winning_path, first_value(load_timestamp) OVER w AS winning_time
  FROM typed_lines
  WINDOW w AS (
    PARTITION BY Distributor_code, Retailer_code, Store_code, EAN_code, date_reported
    ORDER BY load_timestamp DESC, file_name DESC, Brand DESC NULLS LAST, Model DESC NULLS LAST, Price DESC NULLS LAST,
             Stock_units DESC NULLS LAST, Sale_units DESC NULLS LAST, Currency DESC NULLS LAST, file_path DESC)),
g AS (
  SELECT r.file_path, r.load_timestamp, count(*) AS gold_rows
  FROM r
  LEFT JOIN markets m ON r.Market_code = m.market_code3
  LEFT JOIN calendar_days d ON r.date_reported = strptime(CAST(d.date_code AS VARCHAR), '%Y%m%d')
  LEFT JOIN products p ON r.Brand = p.brand AND r.EAN_code = p.ean_code
  LEFT JOIN stores c ON r.Store_code = c.store_code
  WHERE place = 1 GROUP BY ALL),
t AS (
  SELECT file_path, load_timestamp, date_reported, count(*) AS lines,
         count(*) FILTER (place = 1) AS kept,
         count(*) FILTER (place > 1 AND winning_path = file_path AND winning_time = load_timestamp) AS repeated,
         count(*) FILTER (winning_path = file_path AND winning_time <> load_timestamp) AS corrected,
         count(*) FILTER (winning_path <> file_path) AS displaced
  FROM r GROUP BY ALL)
SELECT file_path, load_timestamp AS received_at, date_reported, lines, kept, repeated, corrected, displaced,
       coalesce(gold_rows, 0) AS gold_rows
FROM t LEFT JOIN g USING (file_path, load_timestamp)
