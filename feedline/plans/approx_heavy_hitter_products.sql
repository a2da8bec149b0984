-- Exact unit sums of products holding at least 1% of all units.
WITH p AS (SELECT EAN_code, CAST(sum(Sale_units) AS BIGINT) AS units FROM silver
           WHERE EAN_code IS NOT NULL AND Sale_units > 0 GROUP BY 1)
SELECT EAN_code, units FROM p WHERE units >= 0.01 * (SELECT sum(units) FROM p)
