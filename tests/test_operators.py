"""Operators on small hand-built rows: dedup, joins, components, headers, series."""

import datetime as dt
import random


from feedline.operators.components import min_label_components
from feedline.operators.dedup import keep_latest
from feedline.operators.enrich import join_calendar, salted_left_join
from feedline.schemas import BUSINESS_KEY, SILVER_SCHEMA, WINNER_ORDER

T0 = dt.datetime(2027, 1, 4, 1)
D = dt.date(2026, 12, 28)


def _silver(spark, rows):
    full = []
    for r in rows:
        base = dict(Market_code="AAA", Brand="B", Model="M", Distributor_code="AAADST1", Retailer_code="R",
                    Store_code="S", EAN_code=1, Currency="C", Price=10, Stock_units=5, Sale_units=1,
                    date_reported=D, file_name="f_20261228.csv", load_timestamp=T0)
        base.update(r)
        full.append(tuple(base[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_dedup_winner_rules(spark):
    rows = [
        dict(Store_code="s1", load_timestamp=T0, Sale_units=1),
        dict(Store_code="s1", load_timestamp=T0 + dt.timedelta(hours=1), Sale_units=2),   # later load wins
        dict(Store_code="s2", file_name="a.csv", Sale_units=3),
        dict(Store_code="s2", file_name="b.csv", Sale_units=4),                            # greater file name wins
        dict(Store_code=None, Sale_units=5),
        dict(Store_code=None, Sale_units=6),                                               # nulls form one group
        dict(Store_code="s3", Brand=None, Sale_units=7),
        dict(Store_code="s3", Brand="A", Sale_units=8),                                    # non-null beats null
    ]
    got = {r["Store_code"]: r["Sale_units"] for r in keep_latest(_silver(spark, rows)).collect()}
    assert got == {"s1": 2, "s2": 4, None: 6, "s3": 8}


def test_dedup_is_order_independent_and_idempotent(spark):
    rnd = random.Random(3)
    rows = [dict(Store_code=f"s{rnd.randint(0, 4)}", Sale_units=rnd.randint(0, 3), Model=rnd.choice("xyz"),
                 load_timestamp=T0 + dt.timedelta(minutes=rnd.randint(0, 2))) for _ in range(200)]
    a = keep_latest(_silver(spark, rows))
    b = keep_latest(_silver(spark, list(reversed(rows))).repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(keep_latest(a).collect()) == sorted(a.collect())


def test_twin_brands_survive_with_brand_key(spark):
    from feedline.schemas import BUSINESS_KEY_WITH_BRAND
    rows = [dict(Brand="Vivo"), dict(Brand="Oppo")]
    assert keep_latest(_silver(spark, rows), BUSINESS_KEY).count() == 1
    assert keep_latest(_silver(spark, rows), BUSINESS_KEY_WITH_BRAND, WINNER_ORDER).count() == 2


def test_salted_join_equals_plain_join_under_skew(spark):
    days = [D] * 90 + [D + dt.timedelta(days=i) for i in range(10)] + [None]
    fact = _silver(spark, [dict(date_reported=d, Sale_units=i) for i, d in enumerate(days)])
    cal = spark.createDataFrame([(int(f"{(D + dt.timedelta(days=i)):%Y%m%d}"), 2026, 12, 53, "Dec-2026", "Q4",
                                  "Q4-2026") for i in range(5)] + [(20261228, 2026, 12, 53, "dup", "Q4", "Q4-2026")],
                                "date_code int, year int, month int, week_num int, month_year string, "
                                "quarter string, quarter_year string")
    broadcast = join_calendar(fact, cal)
    salted = join_calendar(fact, cal, max_rows=0, salt_buckets=8)
    cols = ["Sale_units", "date_reported", "d_month_year"]
    assert sorted(broadcast.select(cols).collect()) == sorted(salted.select(cols).collect())
    assert salted.count() == 101 + 91  # the duplicate calendar key doubles the 91 facts of its day


def test_salted_left_join_keeps_unmatched(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    dim = spark.createDataFrame([(1, "x")], "dk int, w string")
    got = sorted(tuple(r) for r in salted_left_join(fact, dim, "k", "dk", 4).select("v", "w").collect())
    assert got == [("a", "x"), ("b", None), ("c", None)]


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(f"n{rnd.randint(0, 60):02d}", f"g{rnd.randint(0, 40)}") for _ in range(80)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, g in pairs:
        a, b = find(n), find(g)
        if a != b:
            parent[a] = b
    groups = {}
    for n, _ in pairs:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    df = spark.createDataFrame(pairs, "node string, group string")
    got = {r["node"]: r["label"] for r in min_label_components(df).collect()}
    assert got == expected


def test_long_chain_of_links_is_one_component(spark):
    links = [(f"s{i:04d}", f"g{i + d}") for i in range(300) for d in (0, 1)]
    got = min_label_components(spark.createDataFrame(links, "node string, group string")).collect()
    assert {(r["node"], r["label"]) for r in got} == {(f"s{i:04d}", "s0000") for i in range(300)}


def test_only_hot_keys_are_copied(spark):
    from feedline.operators.enrich import salted_sides
    fact = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(1000)] + [(None, i) for i in range(100)], "k int, v int")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(500)], "dk int, w string")
    salted, copied = salted_sides(fact, dim, "k", "dk", 8, hot_share=0.1)
    copies = {r["dk"]: r["count"] for r in copied.groupBy("dk").count().collect()}
    assert copies[1] == 8 and sum(n > 1 for n in copies.values()) <= 10
    assert salted.where("k = 1").select("__salt").distinct().count() == 8
    assert salted.where("k is null").select("__salt").distinct().count() == 8
    plain = fact.join(dim, fact["k"] == dim["dk"], "left")
    assert sorted(map(str, salted_left_join(fact, dim, "k", "dk", 8).collect())) == sorted(map(str, plain.collect()))
