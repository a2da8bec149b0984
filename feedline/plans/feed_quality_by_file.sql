WITH g AS (
  SELECT file_path, received_at, Brand, Model, Price, Distributor_code, Retailer_code, Store_code, EAN_code,
         Currency, Stock_units, Sale_units, count(*) AS copies
  FROM report_lines GROUP BY ALL),
x AS (SELECT *,
  (Price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Price) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL)
  OR (EAN_code IS NOT NULL AND (CASE WHEN regexp_full_match(trim(EAN_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(EAN_code) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL)
  OR (Stock_units IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Stock_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Stock_units) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL)
  OR (Sale_units IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Sale_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Sale_units) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL) AS bad,
  coalesce(length(trim(Distributor_code)), 0) = 0 OR coalesce(length(trim(Retailer_code)), 0) = 0
    OR coalesce(length(trim(Store_code)), 0) = 0 OR coalesce(length(trim(EAN_code)), 0) = 0 AS nokey,
  CASE list_extract(string_split(file_path, '/'), 2)
    WHEN 'norvik' THEN 'Norvik' WHEN 'talmo' THEN 'Talmo' WHEN 'qerra' THEN 'Qerra'
    WHEN 'ubiqo' THEN 'Ubiqo' WHEN 'lumen8' THEN 'Lumen8' WHEN 'savo' THEN 'Savo' END AS sheet
  FROM g)
SELECT file_path, CAST(sum(copies) AS BIGINT) AS lines, CAST(count(DISTINCT received_at) AS BIGINT) AS deliveries,
       CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS bad_number_lines,
       CAST(coalesce(sum(copies) FILTER (WHERE nokey), 0) AS BIGINT) AS null_key_lines,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_lines,
       (CASE WHEN regexp_full_match(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '[0-9]{8}')
             THEN TRY_CAST(try_strptime(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '%Y%m%d') AS DATE) END) IS NULL AS bad_date,
       CAST(coalesce(sum(copies) FILTER (WHERE sheet IS NOT NULL AND Brand <> sheet AND lower(trim(Brand)) = lower(sheet)), 0) AS BIGINT) AS case_brand_lines
FROM x GROUP BY file_path
