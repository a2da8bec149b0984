WITH lp AS (
  SELECT m.market_code3, p.brand, p.ean_code,
         greatest(1, CAST(round_even(p.base_price * m.fx_rate * m.price_factor, 0) AS INTEGER)) AS list_price
  FROM products p CROSS JOIN markets m)
SELECT s.Market_code, s.Distributor_code, s.Retailer_code, s.Store_code, s.EAN_code, s.date_reported, s.Brand,
       s.Price, lp.list_price, s.Price / lp.list_price - 1 AS deviation
FROM silver s JOIN lp ON s.Market_code = lp.market_code3 AND s.Brand = lp.brand AND s.EAN_code = lp.ean_code
WHERE s.Price IS NOT NULL AND abs(s.Price / lp.list_price - 1) > 0.15
