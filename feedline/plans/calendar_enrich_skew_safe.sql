SELECT f.Market_code, f.Distributor_code, f.Retailer_code, f.Store_code, f.EAN_code, f.date_reported,
       d.year, d.month, d.week_num, d.month_year, d.quarter, d.quarter_year
FROM silver f LEFT JOIN calendar_days d ON CAST(strftime(f.date_reported, '%Y%m%d') AS INTEGER) = d.date_code
