SELECT Distributor_code, Retailer_code, Store_code, EAN_code, date_reported, Market_code, Stock_units, Sale_units,
       CASE WHEN Sale_units < 0 OR Stock_units < 0 THEN 'negative' ELSE 'sales_above_stock' END AS reason
FROM silver WHERE Stock_units IS NOT NULL AND Sale_units IS NOT NULL
  AND (Sale_units > Stock_units OR Sale_units < 0 OR Stock_units < 0)
