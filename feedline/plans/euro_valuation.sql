WITH e AS (SELECT CASE WHEN min(fx_rate) = max(fx_rate) THEN min(fx_rate) END AS rate FROM markets WHERE local_currency = 'EUR'),
m AS (SELECT market_code3 AS Market_code, CASE WHEN fx_rate <> 0 THEN (SELECT rate FROM e) / fx_rate END AS conversion_rate FROM markets)
SELECT Market_code, Distributor_code, Retailer_code, Store_code, EAN_code, date_reported, conversion_rate,
       CAST(Sale_units AS DOUBLE) * Price * conversion_rate AS total_sale_price_eur_value,
       CAST(Stock_units AS DOUBLE) * Price * conversion_rate AS total_stock_price_eur_value
FROM silver LEFT JOIN m USING (Market_code)
