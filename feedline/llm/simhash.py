"""SimHash near-duplicates, found at the anchors of a covering code.

Fingerprints have 64 bits.  The anchors are pairs of code words of the perfect
binary Golay code on bits 0-22 and 23-45: every fingerprint lies within 3 bits
of one code word in each half, so the covering radius R is 6.  Two fingerprints
that differ in at most t bits have a point between them, t/2 bits from each,
whose anchor lies within R + t/2 of both.  Each fingerprint is therefore sent to
the anchors of all points up to t/2 bits around it: both sides together cover
the radius plus the whole threshold, with far fewer rows than if each side did.

Fingerprints are compared per anchor.  Where many different ones share an
anchor, they are linked through the points between them instead, which takes a
fixed number of rows for each and finds the same links.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of, map_rows, texts_of
from feedline.operators.components import min_label_components
from feedline.session import written

HALF_BITS = 23
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Fingerprints at one anchor that are compared pair by pair.
COMPARED_AT_ANCHOR = 64


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [
        b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.dtype("<u8"))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def masks(bits: int, weight: int) -> np.ndarray:
    """All words of ``bits`` bits with ``weight`` ones."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(bits), weight)], np.uint64)


@lru_cache(maxsize=1)
def nearest_code_word() -> np.ndarray:
    """The number of the Golay code word within 3 bits, for every word of 23 bits."""
    numbers = np.arange(1 << 12, dtype=np.uint64)
    code = np.zeros_like(numbers)
    for bit in range(12):
        code ^= np.where(numbers >> np.uint64(bit) & np.uint64(1), np.uint64(GENERATOR << bit), np.uint64(0))
    nearest = np.empty(1 << HALF_BITS, np.uint16)
    for weight in range(4):
        for error in masks(HALF_BITS, weight):
            nearest[code ^ error] = numbers
    return nearest


def anchors(fingerprints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for the anchor of every point up to ``reach`` bits from a fingerprint."""
    nearest = nearest_code_word()
    low = fingerprints & np.uint64((1 << HALF_BITS) - 1)
    high = fingerprints >> np.uint64(HALF_BITS) & np.uint64((1 << HALF_BITS) - 1)
    around = [[nearest[half[:, None] ^ masks(HALF_BITS, w)].astype(np.uint32) for w in range(reach + 1)] for half in (low, high)]
    found = np.concatenate([
        (a[:, :, None] << np.uint32(12) | b[:, None, :]).reshape(len(fingerprints), -1)
        for i, a in enumerate(around[0]) for b in around[1][:reach + 1 - i]], axis=1)
    found.sort(axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""
    def make(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"],
                   "fingerprint": [simhash(text, shingle_words) for text in texts_of(batch)]}

    return map_rows(documents_of(docs, id_column, text_column), make, "doc_id bigint, fingerprint bigint")


def links(prints: DataFrame, max_bits: int, compared: int = COMPARED_AT_ANCHOR) -> DataFrame:
    """(node, group): fingerprints that share a group are linked, directly or through it."""
    def place(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                rows, found = anchors(values[at:at + 4096].view(np.uint64), max_bits // 2)
                yield {"fingerprint": values[at:at + 4096][rows], "anchor": found.astype(np.int64)}

    placed = written(map_rows(prints.select("fingerprint"), place, "fingerprint bigint, anchor bigint"), "anchors")
    sizes = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = placed.join(sizes, "anchor")

    few = shared.where(F.col("n") <= compared)
    a, b = few.select("anchor", F.col("fingerprint").alias("a")), few.select("anchor", F.col("fingerprint").alias("b"))
    pairs = a.join(b, "anchor").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    linked = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("group"))

    between = [int(m) for w in range(max_bits // 2 + 1) for m in masks(64, w).view(np.int64)]
    crowded = shared.where(F.col("n") > compared).select("fingerprint").distinct()
    through = crowded.select(F.col("fingerprint").alias("node"), F.explode(F.lit(between)).alias("mask")).select(
        "node", F.col("node").bitwiseXOR(F.col("mask")).alias("group"))
    shared_points = through.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    return linked.unionByName(through.join(shared_points, "group").select("node", "group")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits (an even
    number) are linked; ``component_id`` is the smallest id reachable over such
    links.  Texts without words, null ones included, have fingerprint 0 and are
    linked like any other.  Equal fingerprints are compared once.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    marked = written(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = min_label_components(written(links(prints, max_bits), "fingerprint-links"))
    named = components.join(prints, components["node"] == prints["fingerprint"]).select("node", "label", "first_id")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "label").select(F.col("node").alias("fingerprint"), "component_id")
    of_print = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
