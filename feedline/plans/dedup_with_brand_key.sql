SELECT * EXCLUDE (rn) FROM (
  SELECT
    substr(Distributor_code, 1, 3) AS Market_code,
    Brand, Model, Distributor_code, Retailer_code, Store_code, EAN_code, Currency,
    Price, Stock_units, Sale_units, date_reported, file_name, load_timestamp,
    row_number() OVER (
      PARTITION BY substr(Distributor_code, 1, 3), Brand, Distributor_code, Retailer_code, Store_code, EAN_code, date_reported
      ORDER BY load_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
               Model DESC NULLS LAST, Price DESC NULLS LAST, Stock_units DESC NULLS LAST,
               Sale_units DESC NULLS LAST, Currency DESC NULLS LAST) AS rn
  FROM bronze
) WHERE rn = 1
