"""Exact nearest vectors by inner product, with M-trees.

Inner products don't obey the triangle inequality, distances do.  With one more
coordinate that gives all vectors of a tree the same length, the vectors of the
largest inner products with a query are those at the smallest distances.

A tree is one row of a written table.  Its nodes are pages: an inner page
has up to ``FANOUT`` others, a leaf about ``PAGE`` vectors.  Every page has a pivot,
the radius that covers all below it, and the distance to its parent's pivot;
every vector has the distance to its leaf's pivot.  A search opens the page with
the smallest possible distance first and ends when no page can hold a better
vector.  The stored distances rule out pages and vectors before any of their
own distances is computed.

Tasks carry each query's best vectors from tree to tree, so later trees are
mostly ruled out early, and hand on only the best of all.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import map_rows
from feedline.session import written

PAGE, FANOUT = 256, 32
VECTORS_IN_TREE = 32_768
QUERIES_AT_ONCE = 8_192
#: Distances are rounded; bounds allow for this share of a vector's length.
SLACK = 1e-6

TREE = ("ids array<bigint>, vectors binary, to_pivot array<double>, length double, pivots binary, radius array<double>, "
        "to_parent array<double>, first array<int>, last array<int>, leaf array<boolean>")


def _nearest_pivot(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots ** 2).sum(1) - 2 * rows @ pivots.T, axis=1)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A tree over vectors of whole numbers, as columns of ``TREE``; page 0 is the root.

    ``first`` and ``last`` tell a leaf's vectors or an inner page's pages.
    """
    square = (vectors ** 2).sum(1).astype(float)
    length = float(np.sqrt(square.max()))
    raised = np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - square, 0))]).astype(float)
    order, to_pivot = np.empty(len(ids), np.int64), np.empty(len(ids))
    pages = [{"rows": np.arange(len(ids)), "pivot": raised[0], "to_parent": 0.0}]
    filled = 0
    for page in pages:  # pages are added while this goes on
        rows = page.pop("rows")
        distances = np.sqrt(((raised[rows] - page["pivot"]) ** 2).sum(1))
        page["radius"] = float(distances.max())
        page["leaf"] = len(rows) <= PAGE or page["radius"] == 0
        if page["leaf"]:
            page["first"], page["last"] = filled, filled + len(rows)
            order[filled:page["last"]], to_pivot[filled:page["last"]] = rows, distances
            filled = page["last"]
            continue
        # The farthest vector is among the pivots, so a page is always split.
        spread = rows[np.linspace(0, len(rows) - 1, min(FANOUT, len(rows) // PAGE + 2) - 1).astype(int)]
        pivots = np.unique(raised[np.append(spread, rows[distances.argmax()])], axis=0)
        if len(pivots) == 1:
            pivots = np.vstack([pivots, page["pivot"]])
        nearest = _nearest_pivot(raised[rows], pivots)
        page["first"] = len(pages)
        pages += [{"rows": rows[nearest == i], "pivot": pivot, "to_parent": float(np.sqrt(((pivot - page["pivot"]) ** 2).sum()))}
                  for i, pivot in enumerate(pivots) if (nearest == i).any()]
        page["last"] = len(pages)
    columns = {name: [page[name] for page in pages] for name in ("radius", "to_parent", "first", "last", "leaf")}
    return columns | {"ids": ids[order], "vectors": vectors[order].astype("<i8").tobytes(), "to_pivot": to_pivot,
                      "length": length, "pivots": np.array([page["pivot"] for page in pages], "<f8").tobytes()}


class Tree:
    def __init__(self, columns: dict):
        self.length = columns["length"]
        self.ids, self.to_pivot, self.radius, self.to_parent, self.first, self.last, self.leaf = (
            np.asarray(columns[name]) for name in ("ids", "to_pivot", "radius", "to_parent", "first", "last", "leaf"))
        self.vectors = np.frombuffer(columns["vectors"], "<i8").reshape(len(self.ids), -1)
        self.pivots = np.frombuffer(columns["pivots"], "<f8").reshape(len(self.leaf), -1)
        # Products below 2**53 are exact in floating point, which is much faster.
        self.exact = self.vectors.astype(float)

    def search(self, query_id: int, query: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best``, the (-score, id) of up to ``k`` vectors in order, with those of this tree."""
        square = float(query @ query)
        slack = SLACK * (self.length + np.sqrt(square))
        whole = self.exact if self.length ** 2 < 2 ** 52 and square < 2 ** 52 else self.vectors
        asked = query.astype(whole.dtype)

        def reach() -> float:
            """The largest distance at which a vector can still be among the best."""
            return np.sqrt(max(square + self.length ** 2 + 2 * best[-1][0], 0.0)) + slack if len(best) == k else np.inf

        def distance(pages):
            products = self.pivots[pages, :-1] @ query
            return np.sqrt(np.maximum(square + self.length ** 2 - 2 * products, 0))

        start, farthest = float(distance(slice(0, 1))[0]), reach()
        queue = [(start - self.radius[0], 0, start)]
        while queue:
            nearest, page, to_pivot = heapq.heappop(queue)
            if nearest > farthest:
                break
            below = np.arange(self.first[page], self.last[page])
            if self.leaf[page]:
                below = below[np.abs(to_pivot - self.to_pivot[below]) <= farthest]
                scores = whole[below] @ asked
                better = scores >= (-best[-1][0] if len(best) == k else -np.inf)
                if better.any():
                    found = zip((-scores[better]).astype(np.int64).tolist(), self.ids[below[better]].tolist(), strict=True)
                    best = heapq.nsmallest(k, [*best, *(x for x in found if x[1] != query_id)])
                    farthest = reach()
            else:
                below = below[np.abs(to_pivot - self.to_parent[below]) - self.radius[below] <= farthest]
                distances = distance(below)
                for x in zip((distances - self.radius[below]).tolist(), below.tolist(), distances.tolist(), strict=True):
                    if x[0] <= farthest:
                        heapq.heappush(queue, x)
        return best


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(vec_id, vector): each component times ``scale``, rounded down."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", usable)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def build_trees(vectors: DataFrame) -> DataFrame:
    """Trees over (vec_id, vector), each over up to ``VECTORS_IN_TREE`` vectors of one length, written as a table."""
    def build(batches):
        held: dict[int, list] = {}

        def tree(size):
            ids, rows = zip(*held.pop(size), strict=True)
            return {k: [v] for k, v in build_tree(np.array(ids), np.array(rows, np.int64).reshape(len(ids), size)).items()}

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                held.setdefault(len(vector), []).append((vec_id, vector))
                if len(held[len(vector)]) == VECTORS_IN_TREE:
                    yield tree(len(vector))
        for size in list(held):
            yield tree(size)

    return written(map_rows(vectors, build, TREE), "vector-trees")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                    vector_column: str = "embedding", queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each row where ``queries`` holds: query_id, rank, vec_id, score.

    Components are turned into whole numbers first, so scores are exact; equal
    ones rank by vec_id.  Vectors with the query's id are left out.  Rows take
    no part if their id, their vector or one of its components is null or not
    finite.  Vectors of different lengths don't meet.  A repeated query is
    answered once; other repeated vectors are found each on their own.
    """
    spark = vectors.sparkSession
    rows = written(usable_vectors(vectors, id_column, vector_column, scale), "whole-vectors")
    trees = build_trees(rows)
    asked = written(rows.where(queries).dropDuplicates(["vec_id"]), "vector-queries")
    # As many tasks as the cluster runs at once: each hands on k rows for a query.
    dealt = trees.repartition(spark.sparkContext.defaultParallelism)
    blocks = asked.count() // queries_at_once + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        best = _search(dealt, [(r["vec_id"], r["vector"]) for r in part], k)
        found = best if found is None else found.unionByName(best)
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("cost", "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))


def _search(trees: DataFrame, queries: list[tuple[int, list[int]]], k: int) -> DataFrame:
    shared = trees.sparkSession.sparkContext.broadcast([(i, np.array(v, np.int64)) for i, v in queries])

    def search(batches):
        best: dict[int, list] = {}
        for batch in batches:
            for i in range(len(batch["length"])):
                tree = Tree({name: column[i].as_py() for name, column in batch.items()})
                for query_id, query in shared.value:
                    if len(query) == tree.vectors.shape[1]:
                        best[query_id] = tree.search(query_id, query, best.get(query_id, []), k)
        hits = [(query_id, cost, vec_id) for query_id, found in best.items() for cost, vec_id in found]
        yield dict(zip(("query_id", "cost", "vec_id"), zip(*hits, strict=True) if hits else ([], [], []), strict=True))

    return map_rows(trees, search, "query_id bigint, cost bigint, vec_id bigint")
