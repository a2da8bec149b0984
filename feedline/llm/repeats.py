"""Candidates for long passages that repeat anywhere in a corpus, found without comparing documents.

A document is a run of units (bytes or words), and a passage is ``window``
consecutive units.  In every passage the short gram with the smallest hash is
its anchor, so equal passages have equal anchors at equal places.  Neighbouring
passages mostly share an anchor; together they form one segment.

Two scans find the segments that matter.  The first counts all anchors by their
hash, and two bitmaps of bounded size remember which repeat and which are
frequent.  The second sends on only segments with repeated anchors, grouped by
anchor.  A group has at most ``FREQUENT`` segments; those of frequent anchors are
settled by hashes of whole segments and of their passages instead, which spreads
them over the cluster.  False hits in the bitmaps cost work but change no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import map_rows, texts_of
from feedline.session import written

#: Segments with one anchor that are compared in one group.
FREQUENT = 256
#: The largest bitmap, in bits (64 MB); beyond it false hits become more frequent.
MOST_BITS = 1 << 29
#: Bits in each part of a bitmap that Spark builds.
PART_BITS = 32_768
#: Rows that tasks put together before they hand them on.
ROWS_GATHERED = 16_384


@dataclass(frozen=True)
class Units:
    """How a text's bytes are read: ``read`` gives a 64-bit number for each unit, and where units begin and end."""
    window: int
    gram: int  # a power of two
    read: Callable
    clean: Callable  # a piece of the text in the form in which pieces are compared
    split: Callable  # from such a form back to its units
    join: Callable


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """A hash of ``gram`` units from each place on."""
    found, length, factor = units, 1, 0x9E3779B97F4A7C15
    while length < gram:
        found = found[:-length] * np.uint64(factor) + found[length:]
        length, factor = 2 * length, (factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def passage_hashes(units: np.ndarray, window: int) -> np.ndarray:
    """A hash of ``window`` units from each place on, from two grams that cover them."""
    gram = 1 << window.bit_length() - 1
    found = gram_hashes(units, gram)
    return found[:len(units) - window + 1] * np.uint64(0x9E3779B97F4A7C15) ^ found[window - gram:]


def segments(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, anchor's place, first passage, number of passages) of each segment."""
    if len(units) < window:
        return (np.zeros(0, np.uint64),) + 3 * (np.zeros(0, np.int64),)
    hashes, width = gram_hashes(units, gram), window - gram + 1
    low = np.uint64(len(hashes).bit_length())
    order = hashes >> low << low | np.arange(len(hashes), dtype=np.uint64)  # the first of equal ones is smallest
    passages, least, length = len(units) - window + 1, order, 1
    while 2 * length <= width:  # the smallest of ``length`` grams from each place on
        least, length = np.minimum(least[:-length], least[length:]), 2 * length
    least = np.minimum(least[:passages], least[width - length:])
    at = (least & (np.uint64(1) << low) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return hashes[at[first]], at[first], first, np.diff(np.append(first, passages))


class Bitmap:
    """A set of hashes by their lowest bits."""

    def __init__(self, hashes: DataFrame, column: str):
        n = hashes.count()
        self.bits = min(MOST_BITS, max(PART_BITS, 1 << (16 * n).bit_length()))
        place = F.col(column).bitwiseAND(F.lit(self.bits - 1)) + 1
        rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.bytes = np.zeros(self.bits // 8, np.uint8)
        for row in rows.toLocalIterator():
            start = (row["part"] - 1) * PART_BITS // 8
            self.bytes[start:start + PART_BITS // 8] = np.frombuffer(row["bits"], np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(self.bits - 1)
        return (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def gathered(parts: Iterator[dict]) -> Iterator[dict]:
    """The columns of many documents put together, since a batch costs the same however small it is."""
    def together(held: list[dict]) -> dict:
        return {name: np.concatenate([p[name] for p in held]) if isinstance(held[0][name], np.ndarray)
                else list(chain.from_iterable(p[name] for p in held)) for name in held[0]}

    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(next(iter(part.values())))
        if rows >= ROWS_GATHERED:
            yield together(held)
            held, rows = [], 0
    if held:
        yield together(held)


SEGMENT = "anchor bigint, place int, doc_id bigint, start bigint, passages int, content binary"


def repeated_passages(docs: DataFrame, units: Units, compare: Callable[[list[dict]], Iterator[tuple]],
                      later_only: bool) -> DataFrame:
    """(doc_id, start, stop): runs of passages, by their first unit, that also start elsewhere.

    ``docs`` has doc_id and text.  ``compare`` gets the segments of one anchor in
    order of document and start, and gives such runs.  With ``later_only`` a
    passage's first occurrence isn't among them.
    """
    def anchors(batches):
        for batch in batches:
            for text in texts_of(batch):
                hashes, *_ = segments(units.read(text.encode())[0], units.window, units.gram)
                if len(hashes):
                    yield {"anchor": hashes.view(np.int64)}

    counts = written(map_rows(docs.select("text"), lambda b: gathered(anchors(b)), "anchor bigint").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(Bitmap(counts, "anchor"))
    frequent = context.broadcast(Bitmap(counts.where(F.col("n") > FREQUENT), "anchor"))

    def cut(batches, of_frequent):
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch), strict=True):
                data = text.encode()
                numbers, begins, ends = units.read(data)
                anchor, at, first, n = segments(numbers, units.window, units.gram)
                keep = np.flatnonzero(repeated.value.has(anchor) & (frequent.value.has(anchor) == of_frequent))
                if len(keep):
                    anchor, at, first, n = anchor[keep], at[keep], first[keep], n[keep]
                    pieces = zip(begins[first].tolist(), ends[first + n + units.window - 2].tolist(), strict=True)
                    yield {"anchor": anchor.view(np.int64), "place": (at - first).astype(np.int32),
                           "doc_id": np.full(len(keep), doc_id), "start": first, "passages": n.astype(np.int32),
                           "content": [units.clean(data[a:b]) for a, b in pieces]}

    def compared(batches):
        group: list[dict] = []
        for batch in batches:
            names = list(batch)
            found = []
            for values in zip(*(batch[name].to_pylist() for name in names), strict=True):
                row = dict(zip(names, values, strict=True))
                if group and group[0]["anchor"] != row["anchor"]:
                    found += compare(group) if len(group) > 1 else ()
                    group = []
                group.append(row)
            if found:
                yield dict(zip(("doc_id", "start", "stop"), zip(*found), strict=True))
        if len(group) > 1 and (found := list(compare(group))):
            yield dict(zip(("doc_id", "start", "stop"), zip(*found), strict=True))

    runs = "doc_id bigint, start bigint, stop bigint"
    groups = map_rows(docs, lambda b: gathered(cut(b, False)), SEGMENT).repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start")
    found = map_rows(groups, compared, runs)
    if counts.where(F.col("n") > FREQUENT).isEmpty():
        return found
    return found.unionByName(_of_frequent(map_rows(docs, lambda b: gathered(cut(b, True)), SEGMENT), units, later_only))


def _of_frequent(rows: DataFrame, units: Units, later_only: bool) -> DataFrame:
    """Runs within segments of frequent anchors: equal segments are counted first, then the passages of different ones."""
    def likely(batches):
        for batch in batches:
            for content in batch["content"].to_pylist():
                yield {"likely": passage_hashes(units.read(content)[0], units.window).view(np.int64)}

    def passages(batches):
        for batch in batches:
            columns = ("doc_id", "start", "n", "content")
            for doc_id, start, n, content in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                places = np.flatnonzero(repeated.value.has(passage_hashes(units.read(content)[0], units.window)))
                if len(places):
                    parts, k = units.split(content), len(places)
                    digests = b"".join(
                        xxhash.xxh3_128_digest(units.join(parts[i:i + units.window])) for i in places.tolist())
                    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                    yield {"high": high, "low": low, "doc_id": np.full(k, doc_id), "start": start + places,
                           "n": np.full(k, n)}

    rows = written(rows.select("doc_id", "start", "passages", "content",
                               F.unhex(F.md5("content")).alias("segment")), "frequent-segments")
    kinds = written(rows.groupBy("segment").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.first("content").alias("content")), "different-segments")
    members = rows.select("segment", "doc_id", "start", "passages").join(
        kinds.where("n > 1").select("segment", "first"), "segment")
    # Most passages of different segments occur once; a bitmap tells them before they are shuffled with their places.
    counts = written(map_rows(kinds.select("content"), lambda b: gathered(likely(b)), "likely bigint").groupBy(
        "likely").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("likely"), "repeated-passages")
    repeated = kinds.sparkSession.sparkContext.broadcast(Bitmap(counts, "likely"))
    single = written(map_rows(kinds.select("first.*", "n", "content"), lambda b: gathered(passages(b)),
                              "high bigint, low bigint, doc_id bigint, start bigint, n bigint"), "frequent-passages")
    passage = single.groupBy("high", "low")
    if later_only:
        firsts = passage.agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("kinds"))
        members = members.where(F.struct("doc_id", "start") > F.col("first"))
        single = single.join(firsts.where("kinds > 1"), ["high", "low"]).where(
            F.struct("doc_id", "start") > F.col("first"))
    else:  # equal segments are among the members already
        totals = passage.agg(F.sum("n").alias("total")).where("total > 1").drop("total")
        single = single.where("n = 1").drop("n").join(totals, ["high", "low"])
    return members.select("doc_id", "start", (F.col("start") + F.col("passages")).alias("stop")).unionByName(
        single.select("doc_id", "start", (F.col("start") + 1).alias("stop")))


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(doc_id, text, starts, stops) of every document, with the runs found in it."""
    of_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")).select(
        "doc_id", F.col("runs.start").alias("starts"), F.col("runs.stop").alias("stops"))
    return docs.join(of_doc, "doc_id", "left")


def covered(n_units: int, starts: list[int] | None, stops: list[int] | None, window: int) -> np.ndarray:
    """Whether each unit lies in a passage of the runs."""
    found = np.zeros(n_units, bool)
    for start, stop in zip(starts or (), stops or (), strict=True):
        found[start:stop + window - 1] = True
    return found
