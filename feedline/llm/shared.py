"""Helpers that several operators use: document rows and maps over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedline.session import written

ROWS_AT_ONCE = 512
#: Column that tells rows apart, whatever their ids.
ROW_KEY = "_row_key"


def documents_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *more: Column) -> DataFrame:
    """(doc_id, text) of every row, and ``more`` columns; a null text counts as empty.

    Only these columns are read, so others and their names don't matter.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *more)


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` with a unique number in ``ROW_KEY``, written so that every later read finds the same numbers."""
    return written(rows.withColumn(ROW_KEY, F.monotonically_increasing_id()), job)


def map_rows(df: DataFrame, make: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``make`` applied to each partition, given and giving Arrow batches as dicts of columns."""
    arrow = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in StructType.fromDDL(schema)])

    def run(batches):
        columns = ({name: batch.column(i) for i, name in enumerate(batch.schema.names)} for batch in batches)
        for out in make(columns):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def texts_of(batch: dict) -> Iterator[str]:
    """The batch's texts, of which only some are turned into strings at a time."""
    column = batch["text"]
    for at in range(0, len(column), ROWS_AT_ONCE):
        yield from column[at:at + ROWS_AT_ONCE].to_pylist()


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
            "double": pa.float64(), "boolean": pa.bool_()}[name]
