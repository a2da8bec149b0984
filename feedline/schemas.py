"""Column contracts of the feed, bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten text columns of a brand sheet / feed CSV, in the canonical header order.
FEED_COLUMNS = [
    "Brand", "Model", "Price", "Distributor_code", "Retailer_code",
    "Store_code", "EAN_code", "Currency", "Stock_units", "Sale_units",
]
EXPECTED_HEADER = ",".join(FEED_COLUMNS)

# Numeric feed cells and the integral type each is parsed into.
NUMERIC_CELLS = {"Price": "int", "EAN_code": "bigint", "Stock_units": "int", "Sale_units": "int"}

BRONZE_SCHEMA = T.StructType([
    T.StructField("brand_folder", T.StringType()),
    T.StructField("Brand", T.StringType()),
    T.StructField("Model", T.StringType()),
    T.StructField("Distributor_code", T.StringType()),
    T.StructField("Retailer_code", T.StringType()),
    T.StructField("Store_code", T.StringType()),
    T.StructField("EAN_code", T.LongType()),
    T.StructField("Currency", T.StringType()),
    T.StructField("Price", T.IntegerType()),
    T.StructField("Stock_units", T.IntegerType()),
    T.StructField("Sale_units", T.IntegerType()),
    T.StructField("date_reported", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [T.StructField("Market_code", T.StringType())]
    + [f for f in BRONZE_SCHEMA.fields if f.name != "brand_folder"]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Business key of silver: one row per market, distributor, retailer, store, EAN and day.
BUSINESS_KEY = [
    "Market_code", "Distributor_code", "Retailer_code", "Store_code", "EAN_code", "date_reported",
]
# Same key with the brand, so twin models sharing one EAN under two brands both survive.
BUSINESS_KEY_WITH_BRAND = [
    "Market_code", "Brand", "Distributor_code", "Retailer_code", "Store_code", "EAN_code", "date_reported",
]
# Winner order inside a key: latest load, then greatest file name, then greatest payload.
WINNER_ORDER = [
    "load_timestamp", "file_name", "Brand", "Model", "Price", "Stock_units", "Sale_units", "Currency",
]

# Brand sheets a workbook may carry and the folder each one is split into (exact sheet names).
BRAND_SHEETS = {
    "Norvik": "norvik",
    "Talmo": "talmo",
    "Qerra": "qerra",
    "Ubiqo": "ubiqo",
    "Lumen8": "lumen8",
    "Savo": "savo",
}
# Fixed order of brand sheets inside an exported workbook.
BRAND_SHEET_ORDER = ["Norvik", "Talmo", "Qerra", "Ubiqo", "Lumen8", "Savo"]

WORKBOOK_EXTENSIONS = [".xlsx", ".xls", ".xlsm"]

# Gold table: seven groups plus three top-level fields, 46 leaves in all.
# Each entry is (output name, source expression in SQL over the aliased inputs
#   f = silver, m = market, d = calendar, p = product, c = customer).
GOLD_TOP = [
    ("tech_brand_name", "coalesce(f.Brand, p.brand)"),
    ("brand_segment", "CAST(NULL AS STRING)"),
    ("tech_orga_country_name", "m.market_name"),
]
GOLD_GROUPS = [
    ("GEOGRAPHY", [
        ("country_name", "m.market_name"),
        ("market_code2", "m.market_code2"),
        ("market_code3", "m.market_code3"),
        ("zone_code", "CAST(NULL AS STRING)"),
        ("zone_name", "CAST(NULL AS STRING)"),
    ]),
    ("TRANSACTION_DATE", [
        ("period_date", "f.date_reported"),
        ("year", "d.year"),
        ("month", "d.month"),
        ("week_num", "d.week_num"),
        ("month_year", "d.month_year"),
        ("quarter", "d.quarter"),
        ("quarter_year", "d.quarter_year"),
    ]),
    ("PRODUCT", [
        ("product_code", "f.EAN_code"),
        ("brand", "coalesce(f.Brand, p.brand)"),
        ("model", "f.Model"),
        ("display", "p.display_specification"),
        ("processor", "p.processor_chipset"),
        # The published contract fills rear_camera from the front camera field.
        ("rear_camera", "p.front_camera"),
        ("back_camera", "p.back_camera"),
        ("ram", "p.ram_gb"),
        ("rom", "p.rom_options"),
        ("refresh_rate", "p.refresh_rate_hz"),
        ("year_of_launch", "p.launch_year"),
    ]),
    ("CUSTOMER", [
        ("distributor_code", "f.Distributor_code"),
        ("distributor_name", "c.distributor_name"),
        ("retailer_code", "f.Retailer_code"),
        ("retailer_name", "c.retailer_name"),
        ("store_code", "f.Store_code"),
        ("store_name", "c.store_name"),
        ("channel_mode", "c.channel_mode"),
    ]),
    ("CURRENCY", [
        ("currency", "f.Currency"),
        ("hub_currency", "m.hub_currency"),
        ("conversion_rate", "CAST(NULL AS STRING)"),
    ]),
    ("FACT_VALUE", [
        ("asp_local", "f.Price"),
        ("units_sold", "f.Sale_units"),
        ("sale_value", "CAST(f.Sale_units AS BIGINT) * f.Price"),
        ("total_sale_price_eur_value", "CAST(NULL AS STRING)"),
        ("stock_units", "f.Stock_units"),
        ("stock_value", "CAST(f.Stock_units AS BIGINT) * f.Price"),
        ("total_stock_price_eur_value", "CAST(NULL AS STRING)"),
    ]),
    ("METADATA_TECHNICAL", [
        ("file_name", "f.file_name"),
        ("file_creation_date", "f.load_timestamp"),
        ("load_timestamp", "__run_time__"),
    ]),
]
