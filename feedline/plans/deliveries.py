"""Feed deliveries from arrival to gold: the quality gate before the bronze load, the account of
every delivered line, the monthly scorecard of distributors and restated sell-out figures.

A delivery is every feed line of one file path and arrival time.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.calendar import month_start
from feedline.functions.parsing import (
    brand_folder_of,
    date_from_file_name,
    distributor_of_file,
    file_name_of,
    lenient_integer,
)
from feedline.functions.text import norm_brand, units_value
from feedline.operators.conform import bronze_to_silver_rows, feed_to_bronze
from feedline.operators.enrich import bounded_broadcast, enrich
from feedline.plans.common import bronze_rows, silver_from_bronze
from feedline.plans.layers import load_bronze
from feedline.plans.quality import MICROS_PER_DAY, MICROS_PER_HOUR, bad_number_columns, reporting_completeness
from feedline.schemas import BUSINESS_KEY, WINNER_ORDER
from feedline.session import new_run_folder, written
from feedline.sources.tables import read_dimensions, read_feed

log = logging.getLogger("feedline")

DELIVERY = ["file_path", "received_at"]
#: Sell-out figures published before this time are compared with the current ones.
PUBLISHED_AT = datetime(2027, 1, 5, tzinfo=timezone.utc)


def judge_deliveries(feed: DataFrame, least_share: float = 0.5, most_null_keys: float = 0.05) -> DataFrame:
    """One verdict per delivery: accepted, or held back with the reasons.

    A delivery is compared with the mean size of all earlier ones of the same
    brand folder and sender; the first has nothing to be compared with.
    """
    name = file_name_of("file_path")
    null_key = F.col("Distributor_code").isNull() | lenient_integer("EAN_code", "bigint").isNull()
    sizes = feed.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"), F.count_if(null_key).alias("null_key_lines"))
    earlier = (Window.partitionBy("folder", "sender").orderBy(F.unix_micros("received_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    judged = sizes.select(
        "*", date_from_file_name(name).alias("date_reported"), brand_folder_of("file_path").alias("folder"),
        F.coalesce(distributor_of_file(name), name).alias("sender"),
    ).withColumn("usual_lines", F.avg("lines").over(earlier))
    reasons = F.array_compact(F.array(
        F.when(F.col("date_reported").isNull(), "no_date"),
        F.when(F.col("lines") < F.lit(least_share) * F.col("usual_lines"), "few_lines"),
        F.when(F.col("null_key_lines") > F.lit(most_null_keys) * F.col("lines"), "null_keys")))
    return judged.select(*DELIVERY, "date_reported", "lines", "null_key_lines", "usual_lines",
                         reasons.alias("reasons"), (F.size(reasons) == 0).alias("accepted"))


def load_accepted(feed: DataFrame, verdicts: DataFrame, bronze_root: str, quarantine_root: str) -> None:
    """Append the lines of accepted deliveries to bronze and the others, unchanged, to the quarantine table."""
    accepted, _ = bounded_broadcast(verdicts.where("accepted").select(*DELIVERY))
    held, _ = bounded_broadcast(verdicts.where("NOT accepted").select(*DELIVERY))
    load_bronze(feed_to_bronze(feed.join(accepted, DELIVERY, "left_semi")), bronze_root)
    feed.join(held, DELIVERY, "left_semi").write.mode("append").parquet(quarantine_root)
    for row in verdicts.groupBy("accepted").agg(F.count(F.lit(1)).alias("n"), F.sum("lines").alias("lines")).collect():
        log.info("%s deliveries: %s with %s lines", "accepted" if row["accepted"] else "held-back", row["n"], row["lines"])


def bronze_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only sound deliveries into bronze and return the verdict on each."""
    run = new_run_folder(spark, "quality-gate")
    feed = read_feed(spark, tables_dir)
    verdicts = written(judge_deliveries(feed), "delivery-verdicts")
    load_accepted(feed, verdicts, f"{run}/bronze", f"{run}/quarantine")
    return verdicts


def line_outcomes(feed: DataFrame) -> DataFrame:
    """Feed lines counted per business key and delivery, with the delivery whose line is in silver.

    The payload is that of the delivery's best line.  ``place`` is 1 where
    that line is the silver row.  Lines are counted before the window, so a
    key that many lines share has one row per delivery in it.
    """
    # The path is kept as folder and name, and the market is read from the distributor again, so that no text travels twice.
    lines = bronze_to_silver_rows(feed_to_bronze(feed, carry=["file_path"]), ["file_path"]).withColumn(
        "folder", F.expr("left(file_path, length(file_path) - length(file_name))"))
    key = [c for c in BUSINESS_KEY if c != "Market_code"]
    payload = [c for c in WINNER_ORDER if c not in ("load_timestamp", "file_name")]
    per_delivery = lines.groupBy(*key, "folder", "file_name", "load_timestamp").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.struct(*payload)).alias("best"))
    latest = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in ("load_timestamp", "file_name", "best", "folder")])
    placed = per_delivery.withColumn("place", F.row_number().over(latest)).withColumn(
        "winner", F.first(F.struct("folder", "file_name")).over(latest))
    return placed.select(
        F.substring("Distributor_code", 1, 3).alias("Market_code"), *key, F.concat("folder", "file_name").alias("file_path"),
        F.col("load_timestamp").alias("received_at"), "lines", "best.Brand", "place",
        F.concat("winner.folder", "winner.file_name").alias("winning_path"))


def account_for_lines(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What became of each delivery's lines: kept, repeated, corrected later or displaced by another file.

    ``gold_rows`` are the reporting table's rows that stem from the kept lines.
    """
    outcomes = written(line_outcomes(feed), "line-outcomes")
    kept = F.col("place") == 1
    same_file = F.col("file_path") == F.col("winning_path")

    def total(condition, lines):
        return F.sum(F.when(condition, lines).otherwise(0)).cast("bigint")

    counts = outcomes.groupBy(*DELIVERY).agg(
        F.sum("lines").alias("lines"), F.count_if(kept).alias("kept"), total(kept, F.col("lines") - 1).alias("repeated"),
        total(~kept & same_file, F.col("lines")).alias("corrected"),
        total(~kept & ~same_file, F.col("lines")).alias("displaced"))
    gold = enrich(outcomes.where(kept), dims).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("gold_rows"))
    return counts.join(gold, DELIVERY, "left").select(
        *DELIVERY, date_from_file_name(file_name_of("file_path")).alias("date_reported"),
        "lines", "kept", "repeated", "corrected", "displaced", F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every delivered line; fails if the totals differ from the layers' row counts."""
    feed, dims = read_feed(spark, tables_dir), read_dimensions(spark, tables_dir)
    account = written(account_for_lines(feed, dims), "delivery-account")
    totals = account.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "kept", "gold_rows")]).first()
    deduplicated = Observation("silver rows")
    silver = silver_from_bronze(feed_to_bronze(feed)).observe(deduplicated, F.count(F.lit(1)).alias("rows"))
    in_gold = enrich(silver, dims).count()
    tables = (feed.count(), deduplicated.get["rows"], in_gold)
    log.info("rows before dedup, after dedup and in gold: %s, %s, %s", *totals)
    if tuple(totals) != tables:
        raise RuntimeError(f"deliveries account for {tuple(totals)} rows of bronze, silver and gold, which hold {tables}")
    return account


def distributor_scorecard_monthly(spark: SparkSession, tables_dir: str, grace_hours: int = 48) -> DataFrame:
    """Files, late and redelivered files, unreadable numbers and store completeness per distributor and month.

    A file counts for every distributor with lines in it and is judged as a whole.
    """
    group = ["Distributor_code", "month"]
    whole = Window.partitionBy("file_path")
    files = read_feed(spark, tables_dir).groupBy("Distributor_code", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.size(bad_number_columns()) > 0).alias("bad_number_lines"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    ).select("Distributor_code", "lines", "bad_number_lines", F.min("first_at").over(whole).alias("first_at"),
             F.max("last_at").over(whole).alias("last_at"),
             date_from_file_name(file_name_of("file_path")).alias("date_reported"))
    delay = F.unix_micros("first_at") - F.unix_date("date_reported").cast("bigint") * MICROS_PER_DAY
    feed_side = files.groupBy("Distributor_code", month_start("date_reported").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(delay > grace_hours * MICROS_PER_HOUR).alias("late_files"),
        F.count_if(F.col("first_at") < F.col("last_at")).alias("redelivered_files"),
        F.sum("lines").alias("lines"), F.sum("bad_number_lines").alias("bad_number_lines"))
    store_side = reporting_completeness(spark, tables_dir).groupBy(
        "Distributor_code", month_start("date_reported").alias("month")).agg(
        F.sum("expected").alias("expected_reports"), F.sum("reported").alias("received_reports"))
    counts = ["files", "late_files", "redelivered_files", "lines", "bad_number_lines", "expected_reports",
              "received_reports"]
    # Adding up both sides also brings null codes and months together, which a join would not.
    both = feed_side.unionByName(store_side, allowMissingColumns=True).groupBy(*group).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    share = F.when(F.col("expected_reports") != 0, F.col("received_reports") / F.col("expected_reports"))
    return both.select(*group, *counts, share.alias("completeness"))


def restated_sell_out(bronze: DataFrame, published_at: datetime) -> DataFrame:
    """Daily figures per market and brand that differ from those published, with the distributors behind it.

    Only days and markets with a published figure count; later days are news, not restatements.
    """
    def figures(rows: DataFrame, published: bool) -> DataFrame:
        return silver_from_bronze(rows).where(F.col("date_reported").isNotNull()).select(
            "date_reported", "Market_code", norm_brand("Brand").alias("brand"), "Distributor_code",
            F.lit(published).alias("published"), F.col("Sale_units").alias("u"), units_value().alias("v"))

    def total(column: str, published: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("published") == published, F.col(column))), F.lit(0)).cast("bigint")

    both = figures(bronze.where(F.col("load_timestamp") < F.lit(published_at)), True).unionByName(figures(bronze, False))
    group = ["date_reported", "Market_code", "brand"]
    sides = {"published_units": ("u", True), "units": ("u", False), "published_value": ("v", True), "value": ("v", False)}
    differs = (F.col("published_units") != F.col("units")) | (F.col("published_value") != F.col("value"))
    own = both.groupBy(*group, "Distributor_code").agg(
        *[total(*side).alias(name) for name, side in sides.items()], F.max("published").alias("was_published"))
    brands = own.groupBy(*group).agg(
        *[F.sum(name).alias(name) for name in sides], F.max("was_published").alias("was_published"),
        F.sort_array(F.collect_set(F.when(differs, F.col("Distributor_code")))).alias("distributors"))
    day = Window.partitionBy("date_reported", "Market_code")
    return brands.withColumn("was_published", F.max("was_published").over(day)).where(
        F.col("was_published") & differs).select(*group, *sides, "distributors")


def sell_out_restatements(spark: SparkSession, tables_dir: str, published_at: datetime = PUBLISHED_AT) -> DataFrame:
    """Published daily sell-out figures that late or corrected files have changed since."""
    return restated_sell_out(bronze_rows(spark, tables_dir), published_at)
