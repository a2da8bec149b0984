-- Bronze rows: every feed line typed, one row per line, repeats kept.
SELECT
  list_extract(string_split(file_path, '/'), 2) AS brand_folder,
  Brand,
  Model,
  Distributor_code,
  Retailer_code,
  Store_code,
  CASE WHEN regexp_full_match(trim(EAN_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(EAN_code) AS DECIMAL(38,18))) AS BIGINT) END AS EAN_code,
  Currency,
  CASE WHEN regexp_full_match(trim(Price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Price) AS DECIMAL(38,18))) AS INTEGER) END AS Price,
  CASE WHEN regexp_full_match(trim(Stock_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Stock_units) AS DECIMAL(38,18))) AS INTEGER) END AS Stock_units,
  CASE WHEN regexp_full_match(trim(Sale_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Sale_units) AS DECIMAL(38,18))) AS INTEGER) END AS Sale_units,
  CASE WHEN regexp_full_match(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '[0-9]{8}')
       THEN TRY_CAST(try_strptime(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '%Y%m%d') AS DATE) END AS date_reported,
  regexp_extract(file_path, '[^/]*$') AS file_name,
  received_at AS load_timestamp,
  file_path
FROM report_lines
