-- The silver rows of the latest valid report date.
SELECT * FROM silver WHERE date_reported = (SELECT max(date_reported) FROM bronze)
