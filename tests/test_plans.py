"""Physical plans: pruning, broadcasts, ranking by key and no Python in the layer jobs."""

import datetime as dt

from feedline.operators.enrich import flatten_groups, gold_report
from feedline.plans.common import silver_rows
from feedline.sources.tables import read_dimensions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_broadcasts_dimensions_and_stays_in_the_jvm(spark, sf001):
    gold = flatten_groups(gold_report(silver_rows(spark, sf001), read_dimensions(spark, sf001)))
    plan = _plan(gold)
    assert plan.count("BroadcastHashJoin") + plan.count("BroadcastExchange") >= 4
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(silver_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Ranking within the parts of the input, before the shuffle, would hold all of their lines in memory.
    assert "WindowGroupLimit" in plan and "Partial" not in plan


def test_feed_lines_are_not_sorted_before_they_are_brought_together_by_key(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(silver_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above, below = plan.rsplit("Exchange hashpartitioning", 1)
    assert "Sort [" in above and "Sort [" not in below


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    from feedline.plans.quality import date_from_filename, late_file_report
    assert "ReadSchema: struct<file_path:string>" in _plan(date_from_filename(spark, sf001))
    assert "ReadSchema: struct<file_path:string,received_at:timestamp>" in _plan(late_file_report(spark, sf001))
