WITH p AS (
  SELECT *,
    Price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Price) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL AS bp,
    EAN_code IS NOT NULL AND (CASE WHEN regexp_full_match(trim(EAN_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(EAN_code) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL AS be,
    Stock_units IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Stock_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Stock_units) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL AS bs,
    Sale_units IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Sale_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(Sale_units) AS DECIMAL(38,18))) AS INTEGER) END) IS NULL AS bu
  FROM report_lines)
SELECT regexp_extract(file_path, '[^/]*$') AS file_name, received_at, Store_code, EAN_code, Price, Stock_units, Sale_units,
       list_filter([CASE WHEN bp THEN 'Price' END, CASE WHEN be THEN 'EAN_code' END,
                    CASE WHEN bs THEN 'Stock_units' END, CASE WHEN bu THEN 'Sale_units' END], lambda x: x IS NOT NULL) AS bad_columns
FROM p WHERE bp OR be OR bs OR bu
