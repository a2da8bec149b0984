"""Typing of feed lines into bronze rows, and the silver projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.parsing import (
    brand_folder_of,
    date_from_file_name,
    file_name_of,
    lenient_integer,
)
from feedline.schemas import BRONZE_COLUMNS, FEED_COLUMNS, NUMERIC_CELLS, SILVER_COLUMNS


def align_feed_columns(df: DataFrame) -> DataFrame:
    """Feed cells by name; a column the source lacks becomes a null text column."""
    present = set(df.columns)
    missing = [F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS if c not in present]
    return df.select("*", *missing) if missing else df


def typed_cell(name: str) -> Column:
    """A feed cell in its bronze type: integers parsed leniently, text kept as delivered."""
    if name in NUMERIC_CELLS:
        return lenient_integer(F.col(name), NUMERIC_CELLS[name]).alias(name)
    return F.col(name).cast("string").alias(name)


def feed_to_bronze(feed: DataFrame, path_col: str = "file_path",
                   load_time: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Bronze rows from feed lines, one per line, repeats kept.

    * ``brand_folder`` is the second part of the file path, ``file_name`` its last part;
    * ``date_reported`` comes from the file name (null when it carries no valid date);
    * ``load_timestamp`` is the delivery's arrival time unless a load time is given;
    * numbers are parsed leniently, text cells are kept exactly as delivered.

    ``carry`` names extra feed columns to keep alongside.
    """
    df = align_feed_columns(feed)
    fname = file_name_of(F.col(path_col))
    load_ts = load_time if load_time is not None else F.col("received_at")
    out = df.select(
        brand_folder_of(F.col(path_col)).alias("brand_folder"),
        *[typed_cell(c) for c in FEED_COLUMNS],
        date_from_file_name(fname).alias("date_reported"),
        fname.alias("file_name"),
        load_ts.cast("timestamp").alias("load_timestamp"),
        *(carry or []),
    )
    return out.select(*BRONZE_COLUMNS, *(carry or []))


def bronze_to_silver_rows(bronze: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Silver projection before dedup: the market is the first 3 characters of the distributor.

    ``carry`` names extra bronze columns to keep alongside (e.g. the brand folder).
    """
    return bronze.select(
        F.substring(F.col("Distributor_code"), 1, 3).alias("Market_code"),
        *[c for c in SILVER_COLUMNS if c != "Market_code"],
        *(carry or []),
    )
