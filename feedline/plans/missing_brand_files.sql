WITH f AS (
  SELECT DISTINCT
    CASE WHEN strpos(file_name, '_') > 0 THEN regexp_extract(file_name, '^(.*)_', 1) END AS distributor,
    date_reported, brand_folder
  FROM bronze WHERE date_reported IS NOT NULL),
pd AS (SELECT distributor, count(DISTINCT date_reported) AS n_dates, min(date_reported) AS f, max(date_reported) AS l FROM f GROUP BY 1),
pb AS (SELECT distributor, brand_folder, count(DISTINCT date_reported) AS n FROM f GROUP BY 1, 2),
u AS (SELECT pb.distributor, pb.brand_folder, CAST(unnest(generate_series(pd.f, pd.l, INTERVAL 1 DAY)) AS DATE) AS date_reported
      FROM pb JOIN pd ON pb.distributor IS NOT DISTINCT FROM pd.distributor WHERE pb.n * 2 >= pd.n_dates)
SELECT distributor, date_reported, brand_folder FROM u
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.distributor IS NOT DISTINCT FROM u.distributor
                  AND f.brand_folder IS NOT DISTINCT FROM u.brand_folder AND f.date_reported = u.date_reported)
