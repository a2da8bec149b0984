WITH mk AS (SELECT 'market' AS dimension, market_code3 AS key, CAST(count(*) AS BIGINT) AS records,
  list_filter([CASE WHEN count(DISTINCT fx_rate) > 1 OR (count(fx_rate) > 0 AND count(fx_rate) < count(*)) THEN 'fx_rate' END,
               CASE WHEN count(DISTINCT hub_currency) > 1 OR (count(hub_currency) > 0 AND count(hub_currency) < count(*)) THEN 'hub_currency' END,
               CASE WHEN count(DISTINCT landing_folder) > 1 OR (count(landing_folder) > 0 AND count(landing_folder) < count(*)) THEN 'landing_folder' END,
               CASE WHEN count(DISTINCT local_currency) > 1 OR (count(local_currency) > 0 AND count(local_currency) < count(*)) THEN 'local_currency' END,
               CASE WHEN count(DISTINCT market_code2) > 1 OR (count(market_code2) > 0 AND count(market_code2) < count(*)) THEN 'market_code2' END,
               CASE WHEN count(DISTINCT market_name) > 1 OR (count(market_name) > 0 AND count(market_name) < count(*)) THEN 'market_name' END,
               CASE WHEN count(DISTINCT price_factor) > 1 OR (count(price_factor) > 0 AND count(price_factor) < count(*)) THEN 'price_factor' END],
              lambda x: x IS NOT NULL) AS differing_columns
  FROM markets GROUP BY market_code3 HAVING count(*) >= 2),
cd AS (SELECT 'calendar', CAST(date_code AS VARCHAR), CAST(count(*) AS BIGINT),
  list_filter([CASE WHEN count(DISTINCT cal_date) > 1 OR (count(cal_date) > 0 AND count(cal_date) < count(*)) THEN 'cal_date' END,
               CASE WHEN count(DISTINCT month) > 1 OR (count(month) > 0 AND count(month) < count(*)) THEN 'month' END,
               CASE WHEN count(DISTINCT month_year) > 1 OR (count(month_year) > 0 AND count(month_year) < count(*)) THEN 'month_year' END,
               CASE WHEN count(DISTINCT quarter) > 1 OR (count(quarter) > 0 AND count(quarter) < count(*)) THEN 'quarter' END,
               CASE WHEN count(DISTINCT quarter_year) > 1 OR (count(quarter_year) > 0 AND count(quarter_year) < count(*)) THEN 'quarter_year' END,
               CASE WHEN count(DISTINCT week_num) > 1 OR (count(week_num) > 0 AND count(week_num) < count(*)) THEN 'week_num' END,
               CASE WHEN count(DISTINCT year) > 1 OR (count(year) > 0 AND count(year) < count(*)) THEN 'year' END],
              lambda x: x IS NOT NULL)
  FROM calendar_days GROUP BY date_code HAVING count(*) >= 2),
pd AS (SELECT 'product', brand || '|' || CAST(ean_code AS VARCHAR), CAST(count(*) AS BIGINT),
  list_filter([CASE WHEN count(DISTINCT back_camera) > 1 OR (count(back_camera) > 0 AND count(back_camera) < count(*)) THEN 'back_camera' END,
               CASE WHEN count(DISTINCT base_price) > 1 OR (count(base_price) > 0 AND count(base_price) < count(*)) THEN 'base_price' END,
               CASE WHEN count(DISTINCT display_specification) > 1 OR (count(display_specification) > 0 AND count(display_specification) < count(*)) THEN 'display_specification' END,
               CASE WHEN count(DISTINCT front_camera) > 1 OR (count(front_camera) > 0 AND count(front_camera) < count(*)) THEN 'front_camera' END,
               CASE WHEN count(DISTINCT launch_year) > 1 OR (count(launch_year) > 0 AND count(launch_year) < count(*)) THEN 'launch_year' END,
               CASE WHEN count(DISTINCT model_name) > 1 OR (count(model_name) > 0 AND count(model_name) < count(*)) THEN 'model_name' END,
               CASE WHEN count(DISTINCT processor_chipset) > 1 OR (count(processor_chipset) > 0 AND count(processor_chipset) < count(*)) THEN 'processor_chipset' END,
               CASE WHEN count(DISTINCT ram_gb) > 1 OR (count(ram_gb) > 0 AND count(ram_gb) < count(*)) THEN 'ram_gb' END,
               CASE WHEN count(DISTINCT refresh_rate_hz) > 1 OR (count(refresh_rate_hz) > 0 AND count(refresh_rate_hz) < count(*)) THEN 'refresh_rate_hz' END,
               CASE WHEN count(DISTINCT rom_options) > 1 OR (count(rom_options) > 0 AND count(rom_options) < count(*)) THEN 'rom_options' END],
              lambda x: x IS NOT NULL)
  FROM products GROUP BY brand, ean_code HAVING count(*) >= 2),
st AS (SELECT 'customer', store_code, CAST(count(*) AS BIGINT),
  list_filter([CASE WHEN count(DISTINCT channel_mode) > 1 OR (count(channel_mode) > 0 AND count(channel_mode) < count(*)) THEN 'channel_mode' END,
               CASE WHEN count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) THEN 'city' END,
               CASE WHEN count(DISTINCT distributor_code) > 1 OR (count(distributor_code) > 0 AND count(distributor_code) < count(*)) THEN 'distributor_code' END,
               CASE WHEN count(DISTINCT distributor_name) > 1 OR (count(distributor_name) > 0 AND count(distributor_name) < count(*)) THEN 'distributor_name' END,
               CASE WHEN count(DISTINCT opened_on) > 1 OR (count(opened_on) > 0 AND count(opened_on) < count(*)) THEN 'opened_on' END,
               CASE WHEN count(DISTINCT retailer_code) > 1 OR (count(retailer_code) > 0 AND count(retailer_code) < count(*)) THEN 'retailer_code' END,
               CASE WHEN count(DISTINCT retailer_name) > 1 OR (count(retailer_name) > 0 AND count(retailer_name) < count(*)) THEN 'retailer_name' END,
               CASE WHEN count(DISTINCT store_name) > 1 OR (count(store_name) > 0 AND count(store_name) < count(*)) THEN 'store_name' END],
              lambda x: x IS NOT NULL)
  FROM stores GROUP BY store_code HAVING count(*) >= 2)
SELECT * FROM mk UNION ALL SELECT * FROM cd UNION ALL SELECT * FROM pd UNION ALL SELECT * FROM st
