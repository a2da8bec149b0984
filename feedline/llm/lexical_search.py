"""Ranked search of many items at once, in which items share the sums of the terms they have in common.

Terms that several items have form shared sets.  They are mined greedily: the
two terms or sets that occur together in most items become a new set, until no
pair is left that two items share.  The sets form a graph without cycles: each
is the sum of two others or of terms.  For a batch of documents, every sum is
made once, and each item adds up what is left of it.  Weights are whole numbers,
so the order of the additions changes nothing.

Items are taken in blocks of about ``TERMS_AT_ONCE`` terms.  Tasks keep the best
documents of each item, and only these are compared across the cluster.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.decontamination import words_of
from feedline.llm.shared import documents_of, map_rows, texts_of

#: Terms of all items in a block.
TERMS_AT_ONCE = 100_000
#: Nodes of an item, the most widely shared ones, that are looked at for common pairs.
PAIRED = 64
#: Partial sums that a task holds at once (8 bytes each).
SUMS_AT_ONCE = 1 << 22


def shared_sums(items: list[set[int]], first: int) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """Sets of terms that items share, and what each item is the sum of.

    Terms are numbers below ``first``.  The k-th pair returned defines the node
    ``first + k`` as the sum of two earlier nodes.
    """
    parts, holders = [set(x) for x in items], {}
    for i, item in enumerate(items):
        for node in item:
            holders.setdefault(node, set()).add(i)
    sums: list[tuple[int, int]] = []

    def shared(i: int) -> list[int]:
        return sorted((x for x in parts[i] if len(holders[x]) > 1), key=lambda x: (-len(holders[x]), x))[:PAIRED]

    pairs = Counter(pair for i in range(len(items)) for pair in combinations(sorted(shared(i)), 2))
    queue = [(-n, pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(queue)
    while queue:
        n, (a, b) = heapq.heappop(queue)
        both = holders[a] & holders[b]
        if len(both) != -n:
            if len(both) > 1:
                heapq.heappush(queue, (-len(both), (a, b)))
            continue
        node = first + len(sums)
        sums.append((a, b))
        holders[a], holders[b], holders[node] = holders[a] - both, holders[b] - both, both
        for i in both:
            parts[i] = parts[i] - {a, b} | {node}
        for other, times in Counter(x for i in both for x in shared(i) if x != node).items():
            if times > 1:
                heapq.heappush(queue, (-times, (other, node)))
    return sums, parts


class SearchPlan:
    """The items of a block as sums of their terms; ``weights`` has the weight of each term, in the terms' order."""

    def __init__(self, item_terms: list[list[bytes]]):
        repeats = [Counter() for _ in item_terms]
        units: dict[tuple[bytes, int], int] = {}
        of = []
        for seen, terms in zip(repeats, item_terms, strict=True):
            own = set()
            for term in terms:
                seen[term] += 1  # the second occurrence of a term is a unit of its own, with the same value
                own.add(units.setdefault((term, seen[term]), len(units)))
            of.append(own)
        names = sorted({term for term, _ in units})
        self.terms = {term: i for i, term in enumerate(names)}
        self.unit_terms = np.array([self.terms[term] for term, _ in units], np.int64)
        self.sums, parts = shared_sums(of, len(units))
        self.ends = np.cumsum([0, *map(len, parts)])
        self.parts = np.array([x for part in parts for x in sorted(part)], np.int64)
        self.batch = max(1, SUMS_AT_ONCE // (len(units) + len(self.sums) + len(self.parts) + 1))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Score of each item (rows) in each document (columns), from each term's value there."""
        sums = np.empty((len(self.unit_terms) + len(self.sums), values.shape[1]), np.int64)
        sums[:len(self.unit_terms)] = values[self.unit_terms]
        for node, (a, b) in enumerate(self.sums, start=len(self.unit_terms)):
            np.add(sums[a], sums[b], out=sums[node])
        return np.add.reduceat(sums[self.parts], self.ends[:-1], axis=0)


class BestOf:
    """The ``k`` best (score, doc_id) of each item; equal scores in the order of ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, score, doc = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[item, at]), (self.doc, docs[at])))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.score, self.doc = (x[place < self.k] for x in (item, score, doc))
        last = place == self.k - 1
        self.least[item[last]] = score[last]


def _statistics(rows: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, terms in all of them, and in how many documents each of ``terms`` occurs."""
    def count(batches):
        found: Counter = Counter()
        documents = total = 0
        for batch in batches:
            for text in texts_of(batch):
                words = words_of(text)
                documents, total = documents + bool(words), total + len(words)
                found.update(terms.keys() & set(words))
        yield {"term": [None, *found], "n": [documents, *found.values()], "total": [total, *([0] * len(found))]}

    counted = map_rows(rows.select("text"), count, "term binary, n bigint, total bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    whole = next((r for r in counted if r["term"] is None), None)
    return (*((whole["n"], whole["total"]) if whole else (0, 0)), {bytes(r["term"]): r["n"] for r in counted if r["term"]})


def _search(rows: DataFrame, items: list[tuple[str, str]], k: int) -> DataFrame:
    worded = [(item_id, words) for item_id, text in items if (words := words_of(text))]
    plan = SearchPlan([words for _, words in worded])
    documents, total, df = _statistics(rows, plan.terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(t, 0) + 1))) for t in plan.terms], np.int64)
    shared = rows.sparkSession.sparkContext.broadcast((plan, weights, [item_id for item_id, _ in worded]))

    def find(batches):
        plan, weights, item_ids = shared.value
        best = BestOf(len(item_ids), k)
        term, doc, times, docs, lengths = [], [], [], [], []

        def score():
            # A document's own number is in [75, ...): longer ones need more occurrences.
            m = 75 + 25 * np.array(lengths, np.int64) * documents // max(total, 1)
            t, d, tf = (np.array(x, np.int64) for x in (term, doc, times))
            values = np.zeros((len(weights), len(docs)), np.int64)
            values[t, d] = weights[t] * (1_000_000_000 * tf // (1000 * tf + 12 * m[d]))
            best.add(plan.scores(values), np.array(docs, np.int64))
            for x in (term, doc, times, docs, lengths):
                x.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch), strict=True):
                words = words_of(text)
                found = Counter(filter(plan.terms.__contains__, words))
                if found and item_ids:
                    term += map(plan.terms.__getitem__, found)
                    times += found.values()
                    doc += [len(docs)] * len(found)
                    docs.append(doc_id)
                    lengths.append(len(words))
                    if len(docs) == plan.batch:
                        score()
        if docs:
            score()
        yield {"item": [item_ids[i] for i in best.item], "doc_id": best.doc, "score": best.score}

    return map_rows(rows.where(F.col("doc_id").isNotNull()), find, "item string, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank, doc_id, score.

    A term counts more the fewer documents have it, and the more often and the
    shorter the document that has it.  Equal scores rank by doc_id; documents
    without any term of an item aren't listed.  Null texts have no terms.
    Documents without an id count in the statistics but can't be found.
    Repeated documents are found each on their own; repeated items count once.
    """
    rows = documents_of(docs, id_column, text_column)
    asked = items.select(F.col(item_column).cast("string").alias("item"), F.coalesce(
        F.col(text_column).cast("string"), F.lit("")).alias("text")).where(F.col("item").isNotNull()).distinct()
    size = asked.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = size // terms_at_once + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        best = _search(rows, sorted(tuple(r) for r in part.collect()), k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").cast(items.schema[item_column].dataType).alias("item_id"), "rank", "doc_id", "score")
