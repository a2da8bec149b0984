"""Spelling variants, ranked search and vector search against plain versions, on made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import lexical_search, spelling, vector_search


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(seed: int, n: int, letters: str) -> list[str]:
    r = random.Random(seed)
    return sorted({"".join(r.choices(letters, k=r.randrange(1, 9))) for _ in range(n)})


@pytest.mark.parametrize("letters", ["ab", "abé", "a"])
def test_word_index_finds_every_edit(letters):
    words = made_up_words(1, 150, letters)
    asked = [*words, "zb", "azb"]
    found = set()
    for turn in (slice(None), slice(None, None, -1)):
        index = spelling.WordIndex([w[turn] for w in words])
        hits = [(asked[a], index.words[w][turn]) for a, w in zip(*index.near([w[turn] for w in asked]), strict=True)]
        assert len(hits) == len(set(hits))
        found |= set(hits)
    assert found == {(a, b) for a in asked for b in words if one_edit_apart(a, b)}


@pytest.mark.parametrize("at_once", [spelling.WORDS_AT_ONCE, 7])
def test_near_words_in_one_and_in_many_indexes(spark, at_once):
    # One letter ends nearly half of the words, so their group is split.
    words = [w for w in made_up_words(2, 300, "abc") + ["éa" * 3, "éa" * 2 + "é"] if len(w) > 2]
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    found = spelling.near_words(vocabulary, least_length=3, words_at_once=at_once)
    number = dict(zip(words, range(len(words)), strict=True))
    assert sorted(map(tuple, found.collect())) == sorted(
        (a, b, number[b]) for a in words for b in words if one_edit_apart(a, b))


def test_spelling_variants(spark):
    times = {"colour": 500, "color": 9, "colours": 50, "coloures": 5, "colourez": 4, "velvet": 6, "belvet": 6}
    rows = [(w,) for w, n in times.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == {
        "colour": (None, "colour", 500, 1, None), "colours": ("colour", "colour", 50, 2, 500),
        "coloures": ("colours", "colour", 5, 1, 50),
        "velvet": (None, "velvet", 6, 1, None), "belvet": (None, "belvet", 6, 1, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa-ÀB c1c"), (2, None), (None, "x")], "doc_id bigint, text string")
    assert collections.Counter(map(tuple, spelling.document_words(docs).collect())) == {
        (1, "Éa"): 1, (1, "Àb"): 1, (1, "c"): 2, (None, "x"): 1}


def test_shared_sums_add_up_to_the_items():
    r = random.Random(4)
    items = [{t for t in range(40) if r.random() < 0.5} for _ in range(30)] + [set(range(40))] * 2
    sums, parts = lexical_search.shared_sums(items, 40)
    terms = {t: {t} for t in range(40)}
    for node, (a, b) in enumerate(sums, start=40):
        assert not terms[a] & terms[b]
        terms[node] = terms[a] | terms[b]
    for item, part in zip(items, parts, strict=True):
        assert sorted(t for x in part for t in terms[x]) == sorted(item)
    assert len(sums) + sum(map(len, parts)) < sum(map(len, items)) * 0.7


@pytest.mark.parametrize("terms_at_once", [lexical_search.TERMS_AT_ONCE, 10])
def test_search_ranks_like_a_plain_one(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "SUMS_AT_ONCE", 500)  # a few documents in each batch
    r = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "日本"]
    texts = [" ".join(r.choices(words, weights=range(1, 43), k=r.randrange(1, 60))) for _ in range(80)]
    texts += [None, "", " .,! ", texts[0], texts[0], "W1 " * 3000]
    items = [(1, "w1 w2 w3 w3"), (2, "w3 w2 W1, 日本"), (3, None), (4, "nowhere"), (5, "w40 É w40 w39"), (1, "w1 w2 w3 w3")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, item string")
    found = lexical_search.search(docs.repartition(3), spark.createDataFrame(items, "item_id int, text string"), k=7,
                                  terms_at_once=terms_at_once)

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [collections.Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    want = []
    for item_id, text in dict(items).items():
        scores = []
        for i, c in enumerate(counts):
            m = 75 + 25 * sum(c.values()) * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for d in counts) + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)), i))
        want += [(item_id, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:7], 1) if s]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    nothing = lexical_search.search(docs.limit(0), spark.createDataFrame(items, "item_id int, text string"))
    assert nothing.count() == 0 and lexical_search.search(docs, docs.limit(0), item_column="doc_id").count() == 0


def made_up_vectors() -> list[tuple[int, list[float] | None]]:
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, 8))
    rows = [(centres[i % 6] * (1 + i % 3) + r.normal(size=8) * 0.05).tolist() for i in range(400)] + [[0.5] * 8] * 150
    odd = [None, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] + [0.0] * 7, [1.0, 2.0], [], [0.0] * 8]
    return list(enumerate([*rows, *odd]))


@pytest.mark.parametrize("page, in_tree", [(256, 32_768), (8, 200)])
def test_nearest_vectors(spark, monkeypatch, page, in_tree):
    monkeypatch.setattr(vector_search, "PAGE", page)
    monkeypatch.setattr(vector_search, "VECTORS_IN_TREE", in_tree)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([*rows, (None, [1.0] * 8)], "vec_id bigint, embedding array<double>").repartition(2)
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 9 == 0, k=12, queries_at_once=20)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(
        x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, query in whole.items():
        if q % 9 == 0:
            scores = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), i) for i, v in whole.items()
                            if i != q and len(v) == len(query))
            want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:12], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_search_of_a_tree_leaves_most_pages_closed(monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 16)
    r = np.random.default_rng(1)
    centres = r.normal(size=(40, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 50, axis=0) + r.normal(size=(2000, 8)) * 5).astype(np.int64)
    tree = vector_search.Tree(vector_search.build_tree(np.arange(2000), vectors))
    opened = []
    plain = vector_search.heapq.heappop
    monkeypatch.setattr(vector_search.heapq, "heappop", lambda queue: opened.append(1) or plain(queue))
    best = tree.search(-1, vectors[70], [], 5)
    scores = vectors @ vectors[70]
    assert best == sorted(zip((-scores).tolist(), range(2000), strict=True))[:5]
    assert len(opened) < len(tree.leaf) / 4
