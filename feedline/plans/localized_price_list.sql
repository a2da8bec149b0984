SELECT m.market_code3, p.brand, p.ean_code, m.local_currency AS currency,
       greatest(1, CAST(round_even(p.base_price * m.fx_rate * m.price_factor, 0) AS INTEGER)) AS list_price
FROM products p CROSS JOIN markets m
