"""Reading named Parquet tables and the partitioned bronze/silver layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

FEED_TABLE = "report_lines"
SILVER_TABLE = "silver"
LISTING_TABLE = "landing_objects"
MARKETS = "markets"
CALENDAR = "calendar_days"
PRODUCTS = "products"
STORES = "stores"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``; a read failure is fatal."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_dimension(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """A dimension from any Spark source: a catalog table (``fmt="table"``) or a path/format pair.

    A read failure is fatal, so a run never enriches against a missing dimension.
    """
    if fmt == "table":
        return spark.table(source)
    return spark.read.format(fmt).options(**(options or {})).load(source)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines as delivered: file path, arrival time and the ten text cells."""
    return read_table(spark, tables_dir, FEED_TABLE)


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object listing of the file store."""
    return read_table(spark, tables_dir, LISTING_TABLE)


def read_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four enrichment dimensions keyed by role."""
    return {
        "market": read_table(spark, tables_dir, MARKETS),
        "calendar": read_table(spark, tables_dir, CALENDAR),
        "product": read_table(spark, tables_dir, PRODUCTS),
        "customer": read_table(spark, tables_dir, STORES),
    }


def read_bronze(spark: SparkSession, bronze_root: str, report_date: date | None = None) -> DataFrame:
    """Bronze rows of every brand folder and date partition, or of one date.

    The table is partitioned by ``brand_folder`` and ``date_reported``; a date
    filter prunes partitions so a single-date run reads only that date.
    Partition values are read back with their declared types.
    """
    df = (spark.read.option("basePath", bronze_root)
          .schema(BRONZE_SCHEMA)
          .parquet(bronze_root))
    if report_date is not None:
        df = df.where(F.col("date_reported") == F.lit(report_date))
    return df.select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    df = spark.read.schema(SILVER_SCHEMA).parquet(silver_root)
    return df.select(*SILVER_COLUMNS)

