"""Derived layers shared by the reports: typed bronze rows and silver winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.conform import bronze_to_silver_rows, feed_to_bronze
from feedline.operators.dedup import keep_latest
from feedline.schemas import BUSINESS_KEY, BUSINESS_KEY_WITH_BRAND, SILVER_COLUMNS, WINNER_ORDER
from feedline.session import folder_exists
from feedline.sources.tables import SILVER_TABLE, read_feed, read_silver

#: Tasks that at most share the rows of one report date, and so the files of its folder.
SHARES_OF_DATE = 32


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line typed into bronze, load time = arrival time."""
    return feed_to_bronze(read_feed(spark, tables_dir))


def silver_from_bronze(bronze: DataFrame, with_brand: bool = False,
                       keep_folder: bool = False) -> DataFrame:
    """Latest row per business key and report date.

    The bronze brand folder is a last tie-break only; rows tied up to it are
    identical in every silver column.  Rows are brought together by key before
    they are ranked: keys seldom repeat, so sorting each part of the input first
    would drop few rows and take memory for all of its rows.
    """
    rows = bronze_to_silver_rows(bronze, ["brand_folder"] if keep_folder else None)
    key = BUSINESS_KEY_WITH_BRAND if with_brand else BUSINESS_KEY
    order = WINNER_ORDER + (["brand_folder"] if keep_folder else [])
    winners = keep_latest(rows.repartition(*key), key, order)
    return winners if keep_folder else winners.select(*SILVER_COLUMNS)


def silver_by_date(bronze: DataFrame) -> DataFrame:
    """Silver rows, as ``silver_from_bronze`` has them, for a table with a folder for each report date.

    Rows are brought together by date and a share of the keys, and come out
    sorted by date, so they can be ranked and written without another shuffle.
    """
    share = F.pmod(F.xxhash64(*BUSINESS_KEY), F.lit(SHARES_OF_DATE)).cast("int")
    rows = bronze_to_silver_rows(bronze).withColumn("share", share).repartition("date_reported", "share")
    key = ["date_reported", "share", *[c for c in BUSINESS_KEY if c != "date_reported"]]
    return keep_latest(rows, key).select(*SILVER_COLUMNS)


def silver_rows(spark: SparkSession, tables_dir: str, with_brand: bool = False) -> DataFrame:
    """Silver rows for reports: the published table ``<tables_dir>/silver`` if there is one, else made from the feed.

    The variant with the brand in its key is always made from the feed.
    """
    published = f"{tables_dir.rstrip('/')}/{SILVER_TABLE}"
    if not with_brand and folder_exists(spark, published):
        return read_silver(spark, published)
    return silver_from_bronze(bronze_rows(spark, tables_dir), with_brand)
