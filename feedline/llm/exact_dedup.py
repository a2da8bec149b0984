"""Exact deduplication of documents, with frequent texts taken out before the shuffle.

Texts are compared by the SHA-256 of their white-space-normalised form.  A
Misra-Gries pass (Spark's ``freqItems``) names every digest that may hold more
than ``frequent_share`` of the rows.  Those few digests are counted exactly,
their groups are broadcast, and their rows are settled where they are read.
Only the remaining digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of
from feedline.session import written

#: One or more of these characters count as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     frequent_share: float = 0.0005) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the smallest id stays (``keep_id``).  Null texts count as
    empty, and all empty texts are equal.  Rows that repeat an id with the same
    text share one verdict.  Rows without an id go if a row with one has their
    text; else they all stay.  An empty table gives no rows.  At most
    ``1 / frequent_share`` digests are broadcast.
    """
    rows = documents_of(docs, id_column, text_column)
    digests = written(rows.select(
        "doc_id", F.sha2(F.regexp_replace("text", WHITE_SPACE, " "), 256).alias("text_sha256")), "text-digests")

    likely = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = digests.join(F.broadcast(likely), "text_sha256").groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rest = marked.where(F.col("group_size").isNull()).select(
        "doc_id", "text_sha256", F.min("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"))
    return marked.where(F.col("group_size").isNotNull()).unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
