SELECT s.Market_code, s.Distributor_code, s.Currency AS reported_currency, m.local_currency AS expected_currency,
       CAST(count(*) AS BIGINT) AS rows
FROM silver s JOIN markets m ON s.Market_code = m.market_code3
WHERE s.Currency IS NOT NULL AND upper(trim(s.Currency)) <> upper(m.local_currency)
GROUP BY ALL
