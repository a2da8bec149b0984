-- Gold rows flattened to GROUP_field columns (run time column excluded from checks).
SELECT
  coalesce(f.Brand, p.brand) AS tech_brand_name,
  CAST(NULL AS VARCHAR) AS brand_segment,
  m.market_name AS tech_orga_country_name,
  m.market_name AS GEOGRAPHY_country_name,
  m.market_code2 AS GEOGRAPHY_market_code2,
  m.market_code3 AS GEOGRAPHY_market_code3,
  CAST(NULL AS VARCHAR) AS GEOGRAPHY_zone_code,
  CAST(NULL AS VARCHAR) AS GEOGRAPHY_zone_name,
  f.date_reported AS TRANSACTION_DATE_period_date,
  d.year AS TRANSACTION_DATE_year,
  d.month AS TRANSACTION_DATE_month,
  d.week_num AS TRANSACTION_DATE_week_num,
  d.month_year AS TRANSACTION_DATE_month_year,
  d.quarter AS TRANSACTION_DATE_quarter,
  d.quarter_year AS TRANSACTION_DATE_quarter_year,
  f.EAN_code AS PRODUCT_product_code,
  coalesce(f.Brand, p.brand) AS PRODUCT_brand,
  f.Model AS PRODUCT_model,
  p.display_specification AS PRODUCT_display,
  p.processor_chipset AS PRODUCT_processor,
  p.front_camera AS PRODUCT_rear_camera,
  p.back_camera AS PRODUCT_back_camera,
  p.ram_gb AS PRODUCT_ram,
  p.rom_options AS PRODUCT_rom,
  p.refresh_rate_hz AS PRODUCT_refresh_rate,
  p.launch_year AS PRODUCT_year_of_launch,
  f.Distributor_code AS CUSTOMER_distributor_code,
  c.distributor_name AS CUSTOMER_distributor_name,
  f.Retailer_code AS CUSTOMER_retailer_code,
  c.retailer_name AS CUSTOMER_retailer_name,
  f.Store_code AS CUSTOMER_store_code,
  c.store_name AS CUSTOMER_store_name,
  c.channel_mode AS CUSTOMER_channel_mode,
  f.Currency AS CURRENCY_currency,
  m.hub_currency AS CURRENCY_hub_currency,
  CAST(NULL AS VARCHAR) AS CURRENCY_conversion_rate,
  f.Price AS FACT_VALUE_asp_local,
  f.Sale_units AS FACT_VALUE_units_sold,
  CAST(f.Sale_units AS BIGINT) * f.Price AS FACT_VALUE_sale_value,
  CAST(NULL AS VARCHAR) AS FACT_VALUE_total_sale_price_eur_value,
  f.Stock_units AS FACT_VALUE_stock_units,
  CAST(f.Stock_units AS BIGINT) * f.Price AS FACT_VALUE_stock_value,
  CAST(NULL AS VARCHAR) AS FACT_VALUE_total_stock_price_eur_value,
  f.file_name AS METADATA_TECHNICAL_file_name,
  f.load_timestamp AS METADATA_TECHNICAL_file_creation_date,
  current_timestamp AS METADATA_TECHNICAL_load_timestamp
FROM silver f
LEFT JOIN markets m ON f.Market_code = m.market_code3
LEFT JOIN calendar_days d ON CAST(strftime(f.date_reported, '%Y%m%d') AS INTEGER) = d.date_code
LEFT JOIN products p ON f.Brand = p.brand AND f.EAN_code = p.ean_code
LEFT JOIN stores c ON f.Store_code = c.store_code
