"""File-level jobs on temporary folders: workbook codec, split, archive moves, layer rewrites."""

import datetime as dt
import io
import os
import zipfile

import pytest


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_dimension_reader_takes_any_format(spark, sf001, tmp_path):
    from feedline.sources.tables import read_dimension
    markets = spark.read.parquet(f"{sf001}/markets.parquet")
    markets.write.json(str(tmp_path / "markets_json"))
    back = read_dimension(spark, str(tmp_path / "markets_json"), "json")
    assert sorted(r["market_code3"] for r in back.collect()) == sorted(r["market_code3"] for r in markets.collect())
