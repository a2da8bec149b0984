"""Keep the latest row per business key.

A ``row_number`` window filtered to 1 lets Spark plan a ``WindowGroupLimit``
on both sides of the shuffle: each map task keeps only its local winner per
key before anything is exchanged, so a key holding a large share of the rows
(for example rows whose key columns are all null) collapses early instead of
landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.schemas import BUSINESS_KEY, WINNER_ORDER

_RANK = "__winner_rank"


def keep_latest(df: DataFrame, key: Sequence[str] = BUSINESS_KEY,
                order: Sequence[str] = WINNER_ORDER) -> DataFrame:
    """One row per key (nulls compare equal); the greatest ``order`` tuple wins, nulls last."""
    ordering = [F.col(c).desc_nulls_last() for c in order if c not in key]
    w = Window.partitionBy(*[F.col(c) for c in key]).orderBy(*ordering)
    return (df.withColumn(_RANK, F.row_number().over(w))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))
