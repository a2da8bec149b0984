"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written before
the next one starts, so a lost run goes on from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import decontamination, language_id, line_dedup, packing, simhash
from feedline.llm.shared import ROW_KEY, numbered
from feedline.llm.tokens import read_tokenizer
from feedline.session import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have."""
    rows = _keyed(docs)
    found = language_id.identify_languages(rows, language_id.train_models(rows, id_column=ROW_KEY), id_column=ROW_KEY)
    return _without(rows, found.where("rejected")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; one of which nothing stays goes."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = line_dedup.remove_repeated_lines(docs, carried=others).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return found.select("carried.*", "text").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id only if none has any."""
    rows = numbered(docs, "near-copy-documents")
    groups = simhash.near_duplicates(rows, id_column=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    first = rows.select(ROW_KEY, "doc_id").join(groups, ROW_KEY).groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = _keyed(docs)
    found = decontamination.benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW_KEY)
    return _without(rows, found.where(F.size("hit_words") > 0)).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of id and text; rows that share it are alike, and so is what is found in them."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Keyed documents but for those whose key is an id in ``found``."""
    return rows.join(found.select(F.col("doc_id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in their training sequences."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Workers still hold memory from the stages before, so they remember less text than packing alone could.
    return packing.pack_documents(docs, tokenizer, end_id=1, pieces_kept=400_000)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
