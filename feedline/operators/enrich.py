"""Left-outer enrichment of silver rows with the four dimensions, and the
nested reporting (gold) projection.

Dimensions are projected and prefixed before joining so their column names
can never clash with the fact's.  A dimension is broadcast only after a
bounded row count proves it small; otherwise the join is left to Spark's
shuffle strategies (and AQE's skew-join splitting).
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.calendar import date_code
from feedline.schemas import GOLD_GROUPS, GOLD_TOP

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Broadcast ``dim`` when it holds at most ``max_rows`` rows (checked with a bounded count)."""
    if max_rows <= 0:
        return dim, False
    small = dim.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(dim), True) if small else (dim, False)


def prefixed(dim: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


MARKET_COLS = ["market_code3", "market_name", "market_code2", "hub_currency"]
CALENDAR_COLS = ["date_code", "year", "month", "week_num", "month_year", "quarter", "quarter_year"]
PRODUCT_COLS = [
    "brand", "ean_code", "display_specification", "processor_chipset", "front_camera",
    "back_camera", "ram_gb", "rom_options", "refresh_rate_hz", "launch_year",
]
CUSTOMER_COLS = ["store_code", "distributor_name", "retailer_name", "store_name", "channel_mode"]


def join_market(fact: DataFrame, market: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    m, _ = bounded_broadcast(prefixed(market, "m_", MARKET_COLS), max_rows)
    return fact.join(m, fact["Market_code"] == m["m_market_code3"], "left")


def join_calendar(fact: DataFrame, calendar: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                  salt_buckets: int = 16) -> DataFrame:
    """Calendar attributes for each fact row, on ``date_reported`` as yyyyMMdd = ``date_code``.

    The calendar is broadcast when small (no shuffle, hence no skew).  When it
    is not, a salted shuffle join spreads each hot date over ``salt_buckets``
    tasks; the result equals the plain left join.
    """
    d = prefixed(calendar, "d_", CALENDAR_COLS)
    d_b, small = bounded_broadcast(d, max_rows)
    keyed = fact.withColumn("__join_date", date_code(F.col("date_reported")))
    if small:
        out = keyed.join(d_b, keyed["__join_date"] == d_b["d_date_code"], "left")
    else:
        out = salted_left_join(keyed, d, "__join_date", "d_date_code", salt_buckets)
    return out.drop("__join_date")


def salted_sides(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, buckets: int,
                 hot_share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a ``__salt`` that spreads the hot keys over ``buckets`` tasks.

    A frequent-items pass over the fact's keys names those that may hold more than
    ``hot_share`` of the rows (at most ``1 / hot_share``).  Only their dimension rows
    are copied, once for each salt.  Fact rows without a key match nothing and are
    spread as well.  Salts are hashes of the row, so repeated tasks get the same.
    """
    hot = [x for x in fact.stat.freqItems([fact_key], hot_share).first()[0] if x is not None]
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), F.lit(buckets)).cast("int")
    salt = F.when(F.col(fact_key).isNull() | F.col(fact_key).isin(hot), spread).otherwise(0)
    copies = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return fact.withColumn("__salt", salt), dim.withColumn("__salt", F.explode(copies))


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, buckets: int) -> DataFrame:
    """Left join that stays balanced when a few keys hold most fact rows; see ``salted_sides``."""
    salted, copied = salted_sides(fact, dim, fact_key, dim_key, buckets)
    cond = (salted[fact_key] == copied[dim_key]) & (salted["__salt"] == copied["__salt"])
    return salted.join(copied, cond, "left").drop(salted["__salt"]).drop(copied["__salt"])


def join_product(fact: DataFrame, product: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    p, _ = bounded_broadcast(prefixed(product, "p_", PRODUCT_COLS), max_rows)
    cond = (fact["Brand"] == p["p_brand"]) & (fact["EAN_code"] == p["p_ean_code"])
    return fact.join(p, cond, "left")


def join_customer(fact: DataFrame, customer: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    c, _ = bounded_broadcast(prefixed(customer, "c_", CUSTOMER_COLS), max_rows)
    return fact.join(c, fact["Store_code"] == c["c_store_code"], "left")


def enrich(silver: DataFrame, dims: dict[str, DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Silver left-joined in turn to market, calendar, product and customer.

    A duplicate dimension key multiplies the fact row; no match keeps it with nulls.
    """
    out = join_market(silver, dims["market"], max_rows)
    out = join_calendar(out, dims["calendar"], max_rows)
    out = join_product(out, dims["product"], max_rows)
    return join_customer(out, dims["customer"], max_rows)


def _gold_expr(sql: str, run_time: Column) -> Column:
    if sql == "__run_time__":
        return run_time
    # Aliased sources f/m/d/p/c map to the prefixed columns of the enriched frame.
    sql = re.sub(r"\b([mdpc])\.", r"\1_", sql)
    return F.expr(re.sub(r"\bf\.", "", sql))


def nest_report(enriched: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The nested reporting table: three top-level fields and seven struct groups."""
    rt = run_time if run_time is not None else F.current_timestamp()
    top = [_gold_expr(sql, rt).alias(name) for name, sql in GOLD_TOP]
    groups = [
        F.struct(*[_gold_expr(sql, rt).alias(field) for field, sql in fields]).alias(group)
        for group, fields in GOLD_GROUPS
    ]
    return enriched.select(*top, *groups)


def flatten_groups(nested: DataFrame) -> DataFrame:
    """Struct groups flattened to ``<GROUP>_<field>`` columns, order kept."""
    cols = []
    for f in nested.schema.fields:
        if f.dataType.typeName() == "struct":
            cols += [F.col(f"`{f.name}`.`{sub.name}`").alias(f"{f.name}_{sub.name}")
                     for sub in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return nested.select(*cols)


def gold_report(silver: DataFrame, dims: dict[str, DataFrame], run_time: Column | None = None,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    return nest_report(enrich(silver, dims, max_rows), run_time)
