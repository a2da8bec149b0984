"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

An item gives one window for each run of ``window`` consecutive words.  To hold
a window whole, a document must hold each of its words, so one necessary word
is enough as the joined prefix: the one that is rarest in the documents.  Where
it occurs, its place in the window gives the only possible alignment; windows
that would start before or end after the document are passed over, and the rest
are compared word by word.

The windows of up to ``block_bytes`` of items are given to every task; a larger
benchmark is joined block by block.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of, map_rows, texts_of

BLOCK_BYTES = 16 << 20

#: Words are runs of digits, letters a-z (A-Z in lower case) and non-ASCII characters.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split()


def item_windows(items: list[tuple[str, str]], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Items of each distinct window; an item of fewer words is one window, one without words none."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[start:start + window]), set()).add(item_id)
    return found


def _word_counts(rows: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the benchmark occurs in all documents."""
    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch):
                found.update(filter(vocabulary.__contains__, words_of(text)))
        yield {"word": list(found), "n": list(found.values())}

    counted = map_rows(rows.select("text"), count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


def _occurrences(rows: DataFrame, windows: dict[tuple[bytes, ...], set[str]]) -> DataFrame:
    counts = _word_counts(rows, {word for w in windows for word in w})
    by_word: dict[bytes, list] = {}
    for words, items in windows.items():
        at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i]))
        if words[at] in counts:
            by_word.setdefault(words[at], []).append((at, list(words), items))
    shared = rows.sparkSession.sparkContext.broadcast(by_word)

    def find(batches):
        index = shared.value
        for batch in batches:
            n_words, hits, found_items = [], [], []
            for text in texts_of(batch):
                words = words_of(text)
                hit, items = set(), set()
                for i in [i for i, word in enumerate(words) if word in index]:
                    for at, window, of in index[words[i]]:
                        start = i - at
                        if start >= 0 and words[start:start + len(window)] == window:
                            hit.update(range(start, start + len(window)))
                            items |= of
                n_words.append(len(words))
                hits.append(sorted(hit))
                found_items.append(sorted(items))
            yield {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_words": n_words,
                   "hit_words": hits, "items": found_items}

    return map_rows(rows, find, "doc_id bigint, text_key bigint, n_words bigint, hit_words array<bigint>, "
                                "items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES,
                      ) -> DataFrame:
    """One row per document: doc_id, n_words, hit_words (positions within found windows), items (sorted ids).

    Null texts have no words; documents and items without words match nothing.
    Repeated documents give a row each, repeated items count once.  An empty
    benchmark leaves every document clean.
    """
    rows = documents_of(docs, id_column, text_column).withColumn("text_key", F.xxhash64("text"))
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found.append(_occurrences(rows, item_windows([tuple(r) for r in part.collect()], window)))
    if blocks == 1:
        return found[0].drop("text_key")
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    # Each block gives a row for every document; rows that repeat a document are told by their number.
    return union.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / blocks).cast("int").alias("copies"),
    ).select("doc_id", "n_words", "hit_words", "items", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
