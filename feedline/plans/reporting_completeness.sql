WITH b AS (SELECT * FROM bronze WHERE date_reported IS NOT NULL AND Distributor_code IS NOT NULL AND Store_code IS NOT NULL),
sp AS (SELECT Distributor_code, Store_code, min(date_reported) AS f, max(date_reported) AS l FROM b GROUP BY ALL),
rg AS (SELECT Distributor_code, min(f) AS f, max(l) AS l FROM sp GROUP BY ALL),
days AS (SELECT Distributor_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM rg),
e AS (SELECT days.Distributor_code, days.d, count(sp.Store_code) AS expected
      FROM days LEFT JOIN sp ON sp.Distributor_code = days.Distributor_code AND days.d BETWEEN sp.f AND sp.l
      GROUP BY ALL),
r AS (SELECT Distributor_code, date_reported AS d, count(DISTINCT Store_code) AS reported FROM b GROUP BY ALL)
SELECT e.Distributor_code, e.d AS date_reported, CAST(e.expected AS BIGINT) AS expected,
       CAST(coalesce(r.reported, 0) AS BIGINT) AS reported,
       CAST(e.expected - coalesce(r.reported, 0) AS BIGINT) AS missing,
       CASE WHEN e.expected <> 0 THEN coalesce(r.reported, 0) / e.expected END AS completeness
FROM e LEFT JOIN r USING (Distributor_code, d)
