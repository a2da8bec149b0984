"""Delivery checks and transfers on small tables with hand-written results."""

from datetime import datetime

import pytest
from feedline.plans.deliveries import delivery_reconciliation, judge_deliveries


def test_deliveries_are_held_back_with_all_reasons(spark):
    def lines(path, day, n, ean="1"):
        return [(path, datetime(2027, 1, day), "DEU1", ean)] * n

    feed = spark.createDataFrame(
        lines("transformed/x/DEU1_20270101.csv", 2, 10) + lines("transformed/x/DEU1_20270102.csv", 3, 5)
        + lines("transformed/x/DEU1_20270103.csv", 4, 3, "n/a") + lines("transformed/x/DEU1_final.csv", 5, 6)
        + lines("transformed/y/DEU1_20270103.csv", 6, 1),
        "file_path string, received_at timestamp, Distributor_code string, EAN_code string")
    got = {(r.file_path.split("/", 1)[1]): (r.usual_lines, r.reasons, r.accepted) for r in judge_deliveries(feed).collect()}
    assert got == {
        "x/DEU1_20270101.csv": (None, [], True),
        "x/DEU1_20270102.csv": (10.0, [], True),
        "x/DEU1_20270103.csv": (7.5, ["few_lines", "null_keys"], False),
        "x/DEU1_final.csv": (6.0, ["no_date"], False),
        "y/DEU1_20270103.csv": (None, [], True),
    }
