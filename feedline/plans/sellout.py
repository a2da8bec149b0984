"""Sell-out reports over silver: daily, weekly (ISO), monthly, shares, rankings,
trailing windows and channel/price-band mixes.

All of them aggregate silver rows with map-side partial aggregation; windows
run over already aggregated rows (one row per group and period), so no window
partition grows with the raw line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.calendar import date_code, iso_week, iso_year, month_start, week_monday
from feedline.functions.text import norm_brand, units_value
from feedline.operators.enrich import bounded_broadcast
from feedline.plans.common import silver_rows
from feedline.sources.tables import CALENDAR, STORES, read_table


def _sum0(c) -> F.Column:
    """Sum skipping nulls; 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _share(part: str, total: F.Column) -> F.Column:
    return F.when(total != 0, F.col(part).cast("double") / total)


def dated_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a report date, plus normalized brand, ISO week and line value."""
    s = silver_rows(spark, tables_dir).where(F.col("date_reported").isNotNull())
    return s.select(
        *[c for c in s.columns if c != "Brand"],
        norm_brand("Brand").alias("brand"),
        iso_year("date_reported").alias("iso_year"),
        iso_week("date_reported").alias("iso_week"),
        units_value("Sale_units", "Price").alias("sale_value"),
    )


def daily_sell_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, value, stores and lines per day, market, distributor and brand."""
    s = dated_silver(spark, tables_dir)
    return s.groupBy("date_reported", "Market_code", "Distributor_code", "brand").agg(
        _sum0("Sale_units").alias("units"),
        _sum0("sale_value").alias("value"),
        F.countDistinct("Store_code").alias("stores"),
        F.count(F.lit(1)).alias("lines"),
    )


def weekly_sell_out_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, value and reporting days per ISO week, market and brand."""
    return _weekly(dated_silver(spark, tables_dir)).drop("week_monday")


def _weekly(s: DataFrame) -> DataFrame:
    return s.groupBy("iso_year", "iso_week", "Market_code", "brand").agg(
        _sum0("Sale_units").alias("units"),
        _sum0("sale_value").alias("value"),
        F.countDistinct("date_reported").alias("days"),
        F.min(week_monday("date_reported")).alias("week_monday"),
    )


def monthly_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value per market, month and quarter as the calendar dimension names them."""
    s = silver_rows(spark, tables_dir)
    cal = read_table(spark, tables_dir, CALENDAR).select("date_code", "month_year", "quarter_year")
    cal_b, _ = bounded_broadcast(cal)
    j = s.join(cal_b, date_code("date_reported") == cal_b["date_code"], "left")
    return j.groupBy("Market_code", "month_year", "quarter_year").agg(
        _sum0("Sale_units").alias("units"),
        _sum0(units_value()).alias("value"),
    )


def brand_market_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of its market's weekly units and value."""
    w = _weekly(dated_silver(spark, tables_dir))
    per_market = Window.partitionBy("iso_year", "iso_week", "Market_code")
    return w.select(
        "iso_year", "iso_week", "Market_code", "brand", "units", "value",
        _share("units", F.sum("units").over(per_market)).alias("unit_share"),
        _share("value", F.sum("value").over(per_market)).alias("value_share"),
    )


def top_models_by_market_week(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by units per market and ISO week (ties share a rank)."""
    s = dated_silver(spark, tables_dir).where(F.col("EAN_code").isNotNull())
    g = s.groupBy("Market_code", "iso_year", "iso_week", "EAN_code", "brand").agg(
        _sum0("Sale_units").alias("units"), F.max("Model").alias("model"))
    w = Window.partitionBy("Market_code", "iso_year", "iso_week").orderBy(F.col("units").desc())
    ranked = g.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "Market_code", "iso_year", "iso_week", "EAN_code", "brand", "model", "units",
        F.col("rank").cast("int").alias("rank"))


def distributor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributors ranked within market and month by sales value, with their share."""
    s = dated_silver(spark, tables_dir)
    g = s.groupBy("Market_code", month_start("date_reported").alias("month"), "Distributor_code").agg(
        _sum0("sale_value").alias("value"))
    mm = Window.partitionBy("Market_code", "month")
    return g.select(
        "Market_code", "month", "Distributor_code", "value",
        F.dense_rank().over(mm.orderBy(F.col("value").desc())).cast("int").alias("dense_rank"),
        _share("value", F.sum("value").over(mm)).alias("share"),
    )


def retailer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-retailer share and Herfindahl index of each distributor's monthly sales."""
    s = dated_silver(spark, tables_dir)
    per_ret = s.groupBy("Distributor_code", month_start("date_reported").alias("month"), "Retailer_code") \
        .agg(_sum0("sale_value").alias("value"))
    w = Window.partitionBy("Distributor_code", "month")
    with_total = per_ret.withColumn("total", F.sum("value").over(w)).where(F.col("total") > 0)
    return with_total.groupBy("Distributor_code", "month").agg(
        F.first("total").alias("total"),
        F.count(F.lit(1)).alias("retailers"),
        (F.max("value") / F.first("total")).alias("top_share"),
        F.sum(F.pow(F.col("value") / F.col("total"), 2)).alias("hhi"),
    )


def _store_product_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_rows(spark, tables_dir).where(
        F.col("date_reported").isNotNull() & F.col("Store_code").isNotNull() & F.col("EAN_code").isNotNull())
    return s.groupBy("Store_code", "EAN_code", "date_reported").agg(F.sum("Sale_units").alias("units"))


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven calendar days of units per store and product, for every reported day."""
    d = _store_product_days(spark, tables_dir)
    w = (Window.partitionBy("Store_code", "EAN_code")
         .orderBy(F.unix_date("date_reported")).rangeBetween(-6, 0))
    return d.select(
        "Store_code", "EAN_code", "date_reported",
        F.coalesce(F.sum("units").over(w), F.lit(0)).cast("bigint").alias("units_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def week_over_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-on-week change per market and brand; the previous week starts 7 days earlier."""
    w = _weekly(dated_silver(spark, tables_dir))
    prev = (Window.partitionBy("Market_code", "brand")
            .orderBy(F.unix_date("week_monday")).rangeBetween(-7, -7))
    out = w.select(
        "iso_year", "iso_week", "Market_code", "brand", "units", "value",
        F.first("units").over(prev).alias("prev_units"),
        F.first("value").over(prev).alias("prev_value"),
    )
    return out.select(
        "iso_year", "iso_week", "Market_code", "brand",
        "units", "prev_units", _growth("units", "prev_units").alias("unit_growth"),
        "value", "prev_value", _growth("value", "prev_value").alias("value_growth"),
    )


def _growth(cur: str, prev: str) -> F.Column:
    return F.when(F.col(prev) != 0, F.col(cur) / F.col(prev) - 1)


def year_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year-to-date units and value per market and brand for every report day."""
    s = dated_silver(spark, tables_dir)
    d = s.groupBy("Market_code", "brand", "date_reported").agg(
        _sum0("Sale_units").alias("units"), _sum0("sale_value").alias("value"))
    w = (Window.partitionBy("Market_code", "brand", F.year("date_reported"))
         .orderBy("date_reported").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select("Market_code", "brand", "date_reported", "units", "value",
                    F.sum("units").over(w).alias("ytd_units"),
                    F.sum("value").over(w).alias("ytd_value"))


def price_band(price: F.Column) -> F.Column:
    """Band of a local price; thresholds are inclusive."""
    return (F.when(price >= 100000, "p1").when(price >= 50000, "p2").when(price >= 25000, "p3")
            .when(price >= 15000, "p4").otherwise("p5"))


def price_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value per market, ISO week and local price band."""
    s = dated_silver(spark, tables_dir).where(F.col("Price").isNotNull())
    return s.groupBy("Market_code", "iso_year", "iso_week", price_band(F.col("Price")).alias("band")).agg(
        _sum0("Sale_units").alias("units"), _sum0("sale_value").alias("value"))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each market's weekly sales value by store channel."""
    s = dated_silver(spark, tables_dir)
    stores = read_table(spark, tables_dir, STORES).select(
        F.col("store_code").alias("c_store_code"), F.col("channel_mode").alias("c_channel_mode"))
    stores_b, _ = bounded_broadcast(stores)
    j = s.join(stores_b, s["Store_code"] == stores_b["c_store_code"], "left")
    g = j.groupBy("Market_code", "iso_year", "iso_week",
                  F.coalesce(F.col("c_channel_mode"), F.lit("unknown")).alias("channel")).agg(
        _sum0("sale_value").alias("value"))
    mw = Window.partitionBy("Market_code", "iso_year", "iso_week")
    return g.select("Market_code", "iso_year", "iso_week", "channel", "value",
                    _share("value", F.sum("value").over(mw)).alias("share"))


def hierarchy_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units and value at store, retailer, distributor, market and total level."""
    s = dated_silver(spark, tables_dir)
    return spark.sql(
        """
        SELECT iso_year, iso_week,
               CAST(4 - bit_count(grouping_id()) AS INT) AS level,
               Market_code, Distributor_code, Retailer_code, Store_code,
               CAST(coalesce(sum(Sale_units), 0) AS BIGINT) AS units,
               CAST(coalesce(sum(sale_value), 0) AS BIGINT) AS value
        FROM {s}
        GROUP BY iso_year, iso_week, ROLLUP(Market_code, Distributor_code, Retailer_code, Store_code)
        """, s=s)
