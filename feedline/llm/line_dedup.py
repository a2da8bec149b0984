"""Deduplication of lines by overlapping windows of three lines.

Every three consecutive lines of a document are hashed.  A window that also
starts earlier (in a document with a smaller id, or further up in the same one)
is removed; the lines of a document's removed windows are merged into spans.
All lines of a shorter document are one window, which only equals that of a
document with the same lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import ROW_KEY, documents_of, numbered
from feedline.session import written

WINDOW_LINES = 3


def repeated_line_spans(rows: DataFrame) -> DataFrame:
    """(ROW_KEY, spans) of rows with repeated lines; spans are [start, stop) of line numbers from 0.

    ``rows`` has ROW_KEY, doc_id and text.  The span of a document shorter than
    a window stops beyond its end.
    """
    def key(hashes, i):  # lines that a short document lacks are null, which leaves a hash as it is
        three = [F.get(hashes, i + k) for k in range(WINDOW_LINES)]
        return F.struct(F.xxhash64(*three).alias("key"), F.hash(*three).alias("check"))

    blank = F.xxhash64(*[F.xxhash64(F.lit(""))] * WINDOW_LINES)
    hashed = rows.select(
        ROW_KEY, "doc_id", "text", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("hashes"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - WINDOW_LINES, F.lit(0)))
    windows = written(
        hashed.where((F.size("hashes") >= WINDOW_LINES) | F.col("text").rlike(r"\S"))
        .select(ROW_KEY, "doc_id", F.posexplode(F.transform(starts, lambda i: key(F.col("hashes"), i))).alias("line", "w"))
        .select(ROW_KEY, "doc_id", "line", "w.key", "w.check").where(F.col("key") != blank), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY, "line")
    repeated = windows.groupBy("key", "check").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = windows.join(repeated, ["key", "check"]).where(place > F.col("first"))

    lines = Window.partitionBy(ROW_KEY).orderBy("line")
    parts = later.select(ROW_KEY, "line").withColumn(
        "opens", F.coalesce(F.col("line") > F.lag("line").over(lines) + WINDOW_LINES, F.lit(True)).cast("int"))
    spans = parts.withColumn("span", F.sum("opens").over(lines)).groupBy(ROW_KEY, "span").agg(
        F.min("line").alias("start"), (F.max("line") + WINDOW_LINES).alias("stop"))
    return spans.groupBy(ROW_KEY).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          carried: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_removed, text (the lines that stay).

    The first occurrence of each window stays, but for lines that a repeated
    window also covers.  Windows of three empty lines and shorter documents
    without any visible character are not compared.  A null text is one empty
    line.  Rows that repeat an id are documents of their own, in any order;
    those without an id come after all others.  The columns named in
    ``carried`` are added as one struct of that name.
    """
    more = [F.struct(*carried).alias("carried")] if carried else []
    rows = numbered(documents_of(docs, id_column, text_column, *more), "line-documents")
    found = rows.join(repeated_line_spans(rows), ROW_KEY, "left").withColumn("lines", F.split("text", "\n"))
    starts = F.concat(F.array(F.lit(0)), F.col("spans.stop"))
    stops = F.concat(F.col("spans.start"), F.array(F.size("lines")))
    stay = F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice("lines", a + 1, F.greatest(b - a, F.lit(0)))))
    kept = F.when(F.col("spans").isNull(), F.col("lines")).otherwise(stay)
    return found.withColumn("kept", kept).select(
        "doc_id", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed"),
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        *(["carried"] if carried else []))
