WITH completeness AS (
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
FROM e LEFT JOIN r USING (Distributor_code, d)),
raw AS (
  SELECT r.*, t.date_reported, list_count([
      CASE WHEN r.Price IS NOT NULL AND t.Price IS NULL THEN 1 END, CASE WHEN r.EAN_code IS NOT NULL AND t.EAN_code IS NULL THEN 1 END,
      CASE WHEN r.Stock_units IS NOT NULL AND t.Stock_units IS NULL THEN 1 END,
      CASE WHEN r.Sale_units IS NOT NULL AND t.Sale_units IS NULL THEN 1 END]) > 0 AS bad
  FROM report_lines r POSITIONAL JOIN typed_lines t),
f AS (
  SELECT file_path, count(DISTINCT received_at) > 1 AS redelivered,
         coalesce(min(received_at) > any_value(date_reported) + INTERVAL 48 HOUR, false) AS late
  FROM raw GROUP BY 1),
a AS (
  SELECT Distributor_code, date_trunc('month', date_reported) AS month, count(DISTINCT file_path) AS files,
         count(DISTINCT file_path) FILTER (late) AS late_files,
         count(DISTINCT file_path) FILTER (redelivered) AS redelivered_files,
         count(*) AS lines, count(*) FILTER (bad) AS bad_number_lines
  FROM raw JOIN f USING (file_path) GROUP BY ALL),
c AS (
  SELECT Distributor_code, date_trunc('month', date_reported) AS month,
         sum(expected) AS expected_reports, sum(reported) AS received_reports
  FROM completeness GROUP BY ALL)
SELECT coalesce(a.Distributor_code, c.Distributor_code) AS Distributor_code,
       CAST(coalesce(a.month, c.month) AS DATE) AS month,
       coalesce(files, 0) AS files, coalesce(late_files, 0) AS late_files, coalesce(redelivered_files, 0) AS redelivered_files,
       coalesce(lines, 0) AS lines, coalesce(bad_number_lines, 0) AS bad_number_lines,
       CAST(coalesce(expected_reports, 0) AS BIGINT) AS expected_reports,
       CAST(coalesce(received_reports, 0) AS BIGINT) AS received_reports,
       CASE WHEN expected_reports <> 0 THEN received_reports / expected_reports END AS completeness
FROM a FULL JOIN c ON a.Distributor_code = c.Distributor_code AND a.month = c.month
