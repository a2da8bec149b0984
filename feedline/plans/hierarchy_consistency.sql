WITH t AS (SELECT DISTINCT Distributor_code, Retailer_code, Store_code FROM report_lines
           WHERE Distributor_code IS NOT NULL AND Retailer_code IS NOT NULL AND Store_code IS NOT NULL),
f AS (SELECT t.*,
        NOT starts_with(Retailer_code, Distributor_code || 'RET') AS r1,
        NOT starts_with(Store_code, Retailer_code || 'ST') AS r2,
        EXISTS (SELECT 1 FROM stores s WHERE s.store_code = t.Store_code
                AND (s.retailer_code IS DISTINCT FROM t.Retailer_code OR s.distributor_code IS DISTINCT FROM t.Distributor_code)) AS r3,
        count(*) OVER (PARTITION BY Store_code) > 1 AS r4
      FROM t),
r AS (SELECT Distributor_code, Retailer_code, Store_code,
        list_filter([CASE WHEN r1 THEN 'retailer_prefix' END, CASE WHEN r2 THEN 'store_prefix' END,
                     CASE WHEN r3 THEN 'master_parent' END, CASE WHEN r4 THEN 'many_parents' END], lambda x: x IS NOT NULL) AS rules
      FROM f)
SELECT * FROM r WHERE len(rules) > 0
