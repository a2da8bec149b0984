"""Data-quality and audit reports: stage counts, dedup losses, dimension
coverage and duplicates, hierarchy checks, unreadable cells, repeats,
redeliveries, late files and per-file scorecards.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.calendar import date_code
from feedline.functions.parsing import (
    brand_folder_of,
    date_from_file_name,
    date_text_of,
    distributor_of_file,
    file_name_of,
    lenient_integer,
)
from feedline.functions.text import norm_brand
from feedline.operators.dedup import keep_latest
from feedline.operators.enrich import bounded_broadcast
from feedline.operators.series import lower_median
from feedline.plans.common import bronze_rows, silver_from_bronze, silver_rows
from feedline.schemas import BRAND_SHEETS, BUSINESS_KEY, FEED_COLUMNS, NUMERIC_CELLS, WINNER_ORDER
from feedline.session import new_run_folder
from feedline.sources.tables import (
    CALENDAR,
    MARKETS,
    PRODUCTS,
    STORES,
    read_feed,
    read_listing,
    read_table,
)

FEED_ALL = ["file_path", "received_at"] + FEED_COLUMNS


# ------------------------------------------------------------------ layer checks

def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows, null-date rows and silver winners per brand folder, plus a total row."""
    bronze = bronze_rows(spark, tables_dir)
    b = bronze.groupBy("brand_folder").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("date_reported").isNull()).alias("null_date_rows"))
    s = silver_from_bronze(bronze, keep_folder=True).groupBy("brand_folder").agg(
        F.count(F.lit(1)).alias("silver_rows"))
    per = b.join(s, b["brand_folder"].eqNullSafe(s["brand_folder"]), "left").select(
        b["brand_folder"], "bronze_rows", "null_date_rows",
        F.coalesce(s["silver_rows"], F.lit(0)).alias("silver_rows"))
    total = per.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("bronze_rows", "null_date_rows", "silver_rows")])
    return per.unionByName(total.select(F.lit(None).cast("string").alias("brand_folder"), "*"))


def twin_ean_dedup_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the brand-keyed dedup that the standard business key discards, with the winning brand.

    The overall winner of a key is the best of its per-brand winners, so one
    window over the brand-keyed rows ranks them and names the winner.
    """
    per_brand = silver_rows(spark, tables_dir, with_brand=True)
    order = [F.col(c).desc_nulls_last() for c in WINNER_ORDER]
    w = Window.partitionBy(*BUSINESS_KEY).orderBy(*order)
    ranked = per_brand.select("*", F.row_number().over(w).alias("__r"),
                              F.first("Brand").over(w).alias("winner_brand"))
    return ranked.where(F.col("__r") > 1).select(
        *BUSINESS_KEY, "Brand", "winner_brand", "Sale_units", "Stock_units")


def brand_fallback_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting brand: the reported brand when not blank, else the product master's single brand."""
    s = silver_rows(spark, tables_dir)
    master = (read_table(spark, tables_dir, PRODUCTS)
              .groupBy("ean_code")
              .agg(F.countDistinct("brand").alias("__n"), F.max("brand").alias("__b"))
              .select(F.col("ean_code").alias("__ean"),
                      F.when(F.col("__n") == 1, F.col("__b")).alias("master_brand")))
    m, _ = bounded_broadcast(master)
    j = s.join(m, s["EAN_code"] == m["__ean"], "left")
    reported = F.when(F.length(F.trim(F.col("Brand"))) > 0, F.col("Brand"))
    return j.select(*BUSINESS_KEY, "Brand", "master_brand",
                    F.coalesce(reported, F.col("master_brand")).alias("resolved_brand"))


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without a match in each dimension, per missing key."""
    s = silver_rows(spark, tables_dir)
    dims = {
        "market": (read_table(spark, tables_dir, MARKETS).select(F.col("market_code3").alias("k1")),
                   [F.col("Market_code")], _text(F.col("Market_code"))),
        "calendar": (read_table(spark, tables_dir, CALENDAR).select(F.col("date_code").alias("k1")),
                     [date_code("date_reported")],
                     _text(F.date_format("date_reported", "yyyyMMdd"))),
        "product": (read_table(spark, tables_dir, PRODUCTS).select(F.col("brand").alias("k1"),
                                                                  F.col("ean_code").alias("k2")),
                    [F.col("Brand"), F.col("EAN_code")],
                    F.concat(_text(F.col("Brand")), F.lit("|"), _text(F.col("EAN_code")))),
        "customer": (read_table(spark, tables_dir, STORES).select(F.col("store_code").alias("k1")),
                     [F.col("Store_code")], _text(F.col("Store_code"))),
    }
    parts = []
    for name, (dim, fact_keys, key_text) in dims.items():
        keys = [c for c in dim.columns]
        d, _ = bounded_broadcast(dim.distinct())
        fact = s.select(*[k.alias(f"f{i + 1}") for i, k in enumerate(fact_keys)], key_text.alias("missing_key"))
        cond = [fact[f"f{i + 1}"] == d[k] for i, k in enumerate(keys)]
        missing = fact.join(d, cond, "left_anti")
        parts.append(missing.groupBy("missing_key").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("dimension"), "missing_key", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys held by several records, with the columns whose values differ."""
    specs = [
        ("market", MARKETS, ["market_code3"]),
        ("calendar", CALENDAR, ["date_code"]),
        ("product", PRODUCTS, ["brand", "ean_code"]),
        ("customer", STORES, ["store_code"]),
    ]
    parts = []
    for name, table, key in specs:
        dim = read_table(spark, tables_dir, table)
        others = [c for c in dim.columns if c not in key]
        key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
        aggs = [F.count(F.lit(1)).alias("records")]
        for c in others:
            differs = (F.countDistinct(c) > 1) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            aggs.append(differs.alias(f"__d_{c}"))
        g = dim.groupBy(key_text.alias("key")).agg(*aggs).where(F.col("records") >= 2)
        names = F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in sorted(others)])
        parts.append(g.select(F.lit(name).alias("dimension"), "key", "records",
                              F.filter(names, lambda x: x.isNotNull()).alias("differing_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hierarchy_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported (distributor, retailer, store) triples breaking the channel hierarchy rules."""
    feed = read_feed(spark, tables_dir)
    d, r, s = F.col("Distributor_code"), F.col("Retailer_code"), F.col("Store_code")
    triples = feed.where(d.isNotNull() & r.isNotNull() & s.isNotNull()) \
        .select("Distributor_code", "Retailer_code", "Store_code").distinct()
    stores = read_table(spark, tables_dir, STORES).select(
        F.col("store_code").alias("m_store"), F.col("retailer_code").alias("m_ret"),
        F.col("distributor_code").alias("m_dist"))
    st, _ = bounded_broadcast(stores)
    j = triples.join(st, triples["Store_code"] == st["m_store"], "left")
    mismatch = st["m_store"].isNotNull() & (~st["m_ret"].eqNullSafe(r) | ~st["m_dist"].eqNullSafe(d))
    flags = j.groupBy("Distributor_code", "Retailer_code", "Store_code").agg(
        F.max(mismatch.cast("int")).alias("__mp"))
    per_store = Window.partitionBy("Store_code")
    checked = flags.select(
        "*", (F.count(F.lit(1)).over(per_store) > 1).alias("__many"))
    rules = F.array(
        F.when(~r.startswith(F.concat(d, F.lit("RET"))), F.lit("retailer_prefix")),
        F.when(~s.startswith(F.concat(r, F.lit("ST"))), F.lit("store_prefix")),
        F.when(F.col("__mp") == 1, F.lit("master_parent")),
        F.when(F.col("__many"), F.lit("many_parents")),
    )
    out = checked.select("Distributor_code", "Retailer_code", "Store_code",
                         F.filter(rules, lambda x: x.isNotNull()).alias("rules"))
    return out.where(F.size("rules") > 0)


def ean_brand_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes attached to more than one brand by the feed or the product master."""
    feed = read_feed(spark, tables_dir).select(
        lenient_integer("EAN_code", "bigint").alias("ean_code"), norm_brand("Brand").alias("b"))
    feed_pairs = feed.where(F.col("ean_code").isNotNull() & F.col("b").isNotNull()) \
        .groupBy("ean_code").agg(F.array_sort(F.collect_set("b")).alias("feed_brands"))
    rows = feed.where(F.col("ean_code").isNotNull()).groupBy("ean_code").agg(
        F.count(F.lit(1)).alias("feed_rows"))
    master = read_table(spark, tables_dir, PRODUCTS).groupBy("ean_code").agg(
        F.array_sort(F.collect_set(norm_brand("brand"))).alias("master_brands"))
    j = feed_pairs.join(master, "ean_code", "full_outer").join(rows, "ean_code", "left")
    feed_b = F.coalesce("feed_brands", F.array().cast("array<string>"))
    master_b = F.coalesce("master_brands", F.array().cast("array<string>"))
    out = j.select("ean_code", feed_b.alias("feed_brands"), master_b.alias("master_brands"),
                   F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"))
    return out.where(F.size(F.array_distinct(F.concat("feed_brands", "master_brands"))) >= 2)


# ---------------------------------------------------------------- feed checks

def _deliveries_with_copies(feed: DataFrame) -> DataFrame:
    """Distinct lines per delivery with their copy counts (nulls compare equal)."""
    return feed.groupBy(*FEED_ALL).agg(F.count(F.lit(1)).alias("copies"))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries holding exact repeated lines, with the number of extra copies."""
    lines = _deliveries_with_copies(read_feed(spark, tables_dir))
    g = lines.groupBy("file_path", "received_at").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return g.select("file_path", "received_at", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("extra_copies")) \
        .where(F.col("extra_copies") > 0)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with the keys the last delivery changed, added or removed."""
    feed = read_feed(spark, tables_dir)
    deliveries = feed.select("file_path", "received_at").distinct()
    w = Window.partitionBy("file_path")
    ranked = deliveries.select(
        "file_path", "received_at",
        F.dense_rank().over(w.orderBy(F.col("received_at").desc())).alias("__rank"),
        F.count(F.lit(1)).over(w).alias("deliveries"),
        F.min("received_at").over(w).alias("first_at"),
        F.max("received_at").over(w).alias("last_at"))
    multi = ranked.where((F.col("deliveries") >= 2) & (F.col("__rank") <= 2))
    last_two = feed.join(multi, ["file_path", "received_at"], "inner")
    values = F.to_json(F.struct("Price", "Stock_units", "Sale_units"))
    per_key = last_two.groupBy("file_path", "Store_code", "EAN_code", "Brand").agg(
        F.array_sort(F.collect_set(F.when(F.col("__rank") == 1, values))).alias("__last"),
        F.array_sort(F.collect_set(F.when(F.col("__rank") == 2, values))).alias("__prev"),
        F.max((F.col("__rank") == 1).cast("int")).alias("__in_last"),
        F.max((F.col("__rank") == 2).cast("int")).alias("__in_prev"))
    both = (F.col("__in_last") == 1) & (F.col("__in_prev") == 1)
    counts = per_key.groupBy("file_path").agg(
        F.count_if(both & (F.col("__last") != F.col("__prev"))).alias("changed"),
        F.count_if((F.col("__in_last") == 1) & (F.col("__in_prev") == 0)).alias("added"),
        F.count_if((F.col("__in_last") == 0) & (F.col("__in_prev") == 1)).alias("removed"))
    files = multi.groupBy("file_path").agg(
        F.first("deliveries").alias("deliveries"), F.first("first_at").alias("first_at"),
        F.first("last_at").alias("last_at"))
    return files.join(counts, "file_path", "left").select(
        "file_path", "deliveries", "first_at", "last_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changed", "added", "removed")])


def _dated_deliveries(feed: DataFrame) -> DataFrame:
    fname = file_name_of("file_path")
    return feed.groupBy("file_path", "received_at").agg(F.count(F.lit(1)).alias("lines")) \
        .select("*", date_from_file_name(fname).alias("date_reported")) \
        .where(F.col("date_reported").isNotNull())


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _micros_after_day_end(ts: str, d: str) -> F.Column:
    """Microseconds between a UTC instant and the end (next midnight UTC) of a date."""
    return F.unix_micros(F.col(ts)) - (F.unix_date(F.col(d)).cast("bigint") + 1) * MICROS_PER_DAY


def late_file_report(spark: SparkSession, tables_dir: str, grace_hours: int = 48) -> DataFrame:
    """Deliveries arriving later than the grace time after their report date."""
    dd = _dated_deliveries(read_feed(spark, tables_dir))
    after_start = F.unix_micros("received_at") - F.unix_date("date_reported").cast("bigint") * MICROS_PER_DAY
    late = dd.where(after_start > F.lit(grace_hours) * MICROS_PER_HOUR)
    hours = F.expr(f"({_sql_after_day_end()}) div {MICROS_PER_HOUR}")
    return late.select("file_path", "received_at", "date_reported", hours.alias("hours_late"), "lines")


def _sql_after_day_end() -> str:
    return f"unix_micros(received_at) - (CAST(unix_date(date_reported) AS BIGINT) + 1) * {MICROS_PER_DAY}"


def date_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed file's report date as read from its name, null when the name has none."""
    feed = read_feed(spark, tables_dir)
    g = feed.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    fname = file_name_of("file_path")
    return g.select("file_path", fname.alias("file_name"), date_text_of(fname).alias("date_text"),
                    date_from_file_name(fname).alias("date_reported"), "lines")


def file_arrival_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from the end of the report day to a file's first arrival, per distributor."""
    feed = read_feed(spark, tables_dir)
    fname = file_name_of("file_path")
    first = (feed.groupBy("file_path").agg(F.min("received_at").alias("received_at"))
             .select("*", date_from_file_name(fname).alias("date_reported"),
                     distributor_of_file(fname).alias("distributor"))
             .where(F.col("date_reported").isNotNull()))
    delays = first.select("distributor", F.expr(f"({_sql_after_day_end()}) div {MICROS_PER_MINUTE}")
                          .alias("delay"))
    stats = delays.groupBy("distributor").agg(
        F.count(F.lit(1)).alias("files"), F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"), F.count_if(F.col("delay") > 1440).alias("late_files"))
    med = lower_median(delays, ["distributor"], "delay", "median_delay")
    j = stats.join(med, stats["distributor"].eqNullSafe(med["distributor"]), "left")
    return j.select(stats["distributor"], "files", "min_delay", "median_delay", "max_delay", "late_files")


def bad_number_columns() -> F.Column:
    """Names of numeric cells that are present but unreadable, in Price, EAN, stock, sales order."""
    names = [F.when(F.col(c).isNotNull() & lenient_integer(c, t).isNull(), F.lit(c))
             for c, t in NUMERIC_CELLS.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Feed lines with at least one unreadable numeric cell, with the failing columns."""
    q = feed.select(file_name_of("file_path").alias("file_name"), "received_at", "Store_code",
                    "EAN_code", "Price", "Stock_units", "Sale_units",
                    bad_number_columns().alias("bad_columns"))
    return q.where(F.size("bad_columns") > 0)


def cast_failure_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unreadable feed lines to their own quarantine table and return it."""
    path = new_run_folder(spark, "quarantine")
    quarantine_rows(read_feed(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.length(F.trim(F.col(c))) == 0)


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard per feed file: lines, deliveries, unreadable numbers, missing keys,
    repeats, an invalid date in the name and brand spelling slips."""
    feed = read_feed(spark, tables_dir)
    sheet_of = F.create_map(*[x for folder_sheet in
                              [(F.lit(f), F.lit(s)) for s, f in BRAND_SHEETS.items()] for x in folder_sheet])
    folder = brand_folder_of("file_path")
    sheet = F.try_element_at(sheet_of, folder)
    lines = _deliveries_with_copies(feed).select(
        "*",
        (F.size(bad_number_columns()) > 0).alias("__bad"),
        (_blank("Distributor_code") | _blank("Retailer_code") | _blank("Store_code") | _blank("EAN_code"))
        .alias("__nokey"),
        (sheet.isNotNull() & (F.col("Brand") != sheet) & (norm_brand("Brand") == F.lower(sheet)))
        .alias("__case"))
    g = lines.groupBy("file_path").agg(
        F.sum("copies").alias("lines"),
        F.countDistinct("received_at").alias("deliveries"),
        F.sum(F.when(F.col("__bad"), F.col("copies")).otherwise(0)).alias("bad_number_lines"),
        F.sum(F.when(F.col("__nokey"), F.col("copies")).otherwise(0)).alias("null_key_lines"),
        F.sum(F.col("copies") - 1).alias("repeated_lines"),
        F.sum(F.when(F.col("__case"), F.col("copies")).otherwise(0)).alias("case_brand_lines"))
    return g.select("file_path", "lines", "deliveries",
                    F.col("bad_number_lines").cast("bigint"), F.col("null_key_lines").cast("bigint"),
                    F.col("repeated_lines").cast("bigint"),
                    date_from_file_name(file_name_of("file_path")).isNull().alias("bad_date"),
                    F.col("case_brand_lines").cast("bigint"))


def sales_exceed_stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose sales exceed the closing stock, or with negative values."""
    s = silver_rows(spark, tables_dir).where(F.col("Stock_units").isNotNull() & F.col("Sale_units").isNotNull())
    neg = (F.col("Sale_units") < 0) | (F.col("Stock_units") < 0)
    flagged = s.where(neg | (F.col("Sale_units") > F.col("Stock_units")))
    return flagged.select("Distributor_code", "Retailer_code", "Store_code", "EAN_code", "date_reported",
                          "Market_code", "Stock_units", "Sale_units",
                          F.when(neg, "negative").otherwise("sales_above_stock").alias("reason"))


# ----------------------------------------------------------- completeness checks

def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distributor and day: stores expected (active span covers the day) versus reported."""
    b = bronze_rows(spark, tables_dir).where(
        F.col("date_reported").isNotNull() & F.col("Distributor_code").isNotNull()
        & F.col("Store_code").isNotNull())
    reported = b.groupBy("Distributor_code", "date_reported").agg(
        F.countDistinct("Store_code").alias("reported"))
    spans = b.groupBy("Distributor_code", "Store_code").agg(
        F.min("date_reported").alias("f"), F.max("date_reported").alias("l"))
    # Active-store count per day as a running sum of span starts and ends.
    deltas = spans.select("Distributor_code", F.col("f").alias("d"), F.lit(1).alias("delta")).unionByName(
        spans.select("Distributor_code", F.date_add("l", 1).alias("d"), F.lit(-1).alias("delta")))
    delta_by_day = deltas.groupBy("Distributor_code", "d").agg(F.sum("delta").alias("delta"))
    rng = spans.groupBy("Distributor_code").agg(F.min("f").alias("f"), F.max("l").alias("l"))
    days = rng.select("Distributor_code", F.explode(F.sequence("f", "l")).alias("d"))
    w = Window.partitionBy("Distributor_code").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    expected = (days.join(delta_by_day, ["Distributor_code", "d"], "left")
                .select("Distributor_code", F.col("d").alias("date_reported"),
                        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("expected")))
    j = expected.join(reported, ["Distributor_code", "date_reported"], "left")
    rep = F.coalesce("reported", F.lit(0)).cast("bigint")
    return j.select("Distributor_code", "date_reported", "expected", rep.alias("reported"),
                    (F.col("expected") - rep).alias("missing"),
                    F.when(F.col("expected") != 0, rep / F.col("expected")).alias("completeness"))


def missing_brand_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand files a distributor usually sends that are absent on one of its report days."""
    feed = read_feed(spark, tables_dir)
    fname = file_name_of("file_path")
    files = (feed.select(distributor_of_file(fname).alias("distributor"),
                         date_from_file_name(fname).alias("date_reported"),
                         brand_folder_of("file_path").alias("brand_folder"))
             .where(F.col("date_reported").isNotNull()).distinct())
    per_dist = files.groupBy("distributor").agg(
        F.countDistinct("date_reported").alias("n_dates"),
        F.min("date_reported").alias("f"), F.max("date_reported").alias("l"))
    per_brand = files.groupBy("distributor", "brand_folder").agg(F.countDistinct("date_reported").alias("n"))
    usual = per_brand.join(per_dist, per_brand["distributor"].eqNullSafe(per_dist["distributor"])) \
        .where(F.col("n") * 2 >= F.col("n_dates")) \
        .select(per_brand["distributor"], "brand_folder", F.explode(F.sequence("f", "l")).alias("date_reported"))
    keys = ["distributor", "date_reported", "brand_folder"]
    cond = [usual[k].eqNullSafe(files[k]) for k in keys]
    return usual.join(files, cond, "left_anti").select(*keys)


# -------------------------------------------------------------- price checks

def localized_prices(products: DataFrame, markets: DataFrame) -> DataFrame:
    """Every product priced for every market: max(1, round-half-even(base x fx x uplift)).

    The output is the product of the two tables.  The markets are broadcast
    where a count proves them few; otherwise Spark pairs the partitions.
    """
    m, _ = bounded_broadcast(markets.select("market_code3", "local_currency", "fx_rate", "price_factor"))
    raw = F.bround(F.col("base_price") * F.col("fx_rate") * F.col("price_factor"), 0)
    return products.crossJoin(m).select(
        "market_code3", "brand", "ean_code", F.col("local_currency").alias("currency"),
        F.greatest(F.lit(1), raw.cast("int")).alias("list_price"))


def localized_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return localized_prices(read_table(spark, tables_dir, PRODUCTS), read_table(spark, tables_dir, MARKETS))


def off_list_price_rows(spark: SparkSession, tables_dir: str, threshold: float = 0.15) -> DataFrame:
    """Silver rows whose price deviates from the localized list price by more than the threshold."""
    s = silver_rows(spark, tables_dir).where(F.col("Price").isNotNull())
    prices = localized_price_list(spark, tables_dir).select(
        F.col("market_code3").alias("__m"), F.col("brand").alias("__b"),
        F.col("ean_code").alias("__e"), "list_price")
    p, _ = bounded_broadcast(prices)
    j = s.join(p, (s["Market_code"] == p["__m"]) & (s["Brand"] == p["__b"]) & (s["EAN_code"] == p["__e"]))
    dev = F.col("Price") / F.col("list_price") - 1
    return j.where(F.abs(dev) > threshold).select(
        "Market_code", "Distributor_code", "Retailer_code", "Store_code", "EAN_code", "date_reported",
        "Brand", "Price", "list_price", dev.alias("deviation"))


# ------------------------------------------------------------- rerun guard

def default_previous_run(spark: SparkSession, tables_dir: str) -> datetime:
    """Sample previous bronze run: one day before the latest arrival."""
    return read_feed(spark, tables_dir).agg(F.max("received_at")).first()[0] - timedelta(days=1)


def bronze_rerun_guard(spark: SparkSession, tables_dir: str, previous_run: datetime | None = None) -> DataFrame:
    """Feed CSVs still present since the previous run, and the rows a rerun would append again."""
    p = previous_run or default_previous_run(spark, tables_dir)
    objects = read_listing(spark, tables_dir).where(
        F.col("object_path").startswith("transformed/") & F.col("object_path").endswith(".csv")
        & (F.col("created_at") < F.lit(p))).select("object_path", "created_at")
    deliveries = (read_feed(spark, tables_dir).where(F.col("received_at") < F.lit(p))
                  .groupBy("file_path", "received_at").agg(F.count(F.lit(1)).alias("rows")))
    latest = keep_latest(deliveries, ["file_path"], ["received_at"])
    return objects.join(latest, objects["object_path"] == latest["file_path"], "inner") \
        .select("object_path", "created_at", "rows")


def distributor_dedup_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store codes that are one physical store: linked by code or by name and city, transitively."""
    from feedline.operators.components import min_label_components

    stores = read_table(spark, tables_dir, STORES)
    name_city = F.when(F.col("store_name").isNotNull() & F.col("city").isNotNull(),
                       F.concat(F.lit("n|"), F.lower(F.trim("store_name")), F.lit("|"), F.lower(F.trim("city"))))
    by_code = stores.select(F.col("store_code").alias("node"), F.concat(F.lit("c|"), "store_code").alias("group"))
    by_name = stores.select(F.col("store_code").alias("node"), name_city.alias("group")) \
        .where(F.col("group").isNotNull())
    labels = min_label_components(by_code.unionByName(by_name))
    w = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(w, "label").select(F.col("node").alias("store_code"), F.col("label").alias("group_id"),
                                          "group_size")


def currency_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines whose currency is not the local currency of their market, per distributor.

    Currencies compare after trimming and ignoring case; rows of markets
    absent from the market dimension and rows without a currency are left out.
    """
    s = silver_rows(spark, tables_dir).where(F.col("Currency").isNotNull())
    m = read_table(spark, tables_dir, MARKETS).select(F.col("market_code3").alias("__m"), "local_currency")
    mb, _ = bounded_broadcast(m)
    j = s.join(mb, s["Market_code"] == mb["__m"])
    bad = j.where(F.upper(F.trim("Currency")) != F.upper(F.col("local_currency")))
    return bad.groupBy("Market_code", "Distributor_code", F.col("Currency").alias("reported_currency"),
                       F.col("local_currency").alias("expected_currency")).agg(F.count(F.lit(1)).alias("rows"))
