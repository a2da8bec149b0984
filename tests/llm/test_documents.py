"""Each operator against a plain version of itself, on made-up documents with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from feedline.llm import (decontamination, exact_dedup, language_id, line_dedup, packing, repeats, simhash,
                          substring_dedup, suffix_dedup, token_files, url_filter)
from feedline.llm.tokens import PieceEncoder, read_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, n_words string, fingerprint string, start string"


def made_up_texts() -> list[str | None]:
    r = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("lo", "ma", "sé", "tu") for b in ("ra", "ni", "ko") for c in ("", "s", "n")]

    def prose(n):
        return " ".join(r.choice(words) + ("\n" if r.random() < 0.1 else "") for _ in range(n))

    passage, long = prose(60), prose(3000)
    near = passage.split(" ")
    near[30] = "other"
    return [None, "", "   \n\t ", "one", "A  b\tc", "a b c", *(prose(n) for n in (5, 19, 20, 21, 80, 300)), passage, passage,
            f"{prose(10)} {passage} {prose(12)}", f"{prose(9)} {passage}", " ".join(near), long, f"x {long[:9000]}",
            "same same " * 40, "z" * 700, f"{passage}\n{passage}", "<|endoftext|> three   spaces \n x", "日本語 テキスト"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "clash", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def tokenizer(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_exact_duplicates(docs, texts, empty):
    plain = {i: re.sub("[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = collections.defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    want = {i: (min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    for share in (0.0005, 0.09):  # with all and with no digest settled before the shuffle
        got = exact_dedup.exact_duplicates(docs, frequent_share=share)
        assert by_id(got, "keep_id", "group_size", "text_sha256") == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("share", [0.0005, 0.4])
def test_exact_duplicates_without_ids(spark, share):
    rows = [(None, "a"), (2, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c"), (5, "d")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), frequent_share=share)
    assert sorted(map(str, ((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()))) == sorted(map(str, [
        (None, 2, 2, False), (2, 2, 2, True), (None, None, 2, True), (None, None, 2, True), (5, 5, 2, True), (5, 5, 2, True), (5, 5, 1, True)]))


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    path, vocabulary = str(tmp_path / "files"), tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, vocabulary, end_id=2)
    plain, start, want = Tokenizer.from_str(vocabulary), 0, {}
    for i, t in sorted(texts.items()):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        if i % 5 == 0:
            assert token_files.read_tokens(spark, path, i) == [ids]
    assert by_id(token_files.read_token_index(spark, path), "start", "n_tokens", "ids_crc32") == want
    odd = docs.sparkSession.createDataFrame([(None, "no id"), (7, "a b"), (7, "c")], "doc_id bigint, text string")
    token_files.write_token_files(odd, f"{path}-odd", vocabulary, end_id=2)
    assert sorted(token_files.read_tokens(spark, f"{path}-odd", 7)) == sorted(
        plain.encode(t, add_special_tokens=False).ids + [2] for t in ("a b", "c"))
    token_files.write_token_files(empty, f"{path}-none", vocabulary, end_id=2)
    assert token_files.read_token_index(spark, f"{path}-none").count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    parts = ["a", "Éa", " ", "\n", "\t", "b,", "12", "\r\n", "the"]
    r = random.Random(6)
    texts = ["".join(r.choices(parts, k=r.randrange(9))) for _ in range(600)]
    plain = Tokenizer.from_str(tokenizer(name))
    encoder = PieceEncoder(tokenizer(name), pieces_kept=20)
    found = [x for i in range(0, len(texts), 50) for x in encoder.encode(texts[i:i + 50])]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(docs, texts, empty):
    vocabulary = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_str(vocabulary)
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    pieces = packing.pack_documents(docs, vocabulary, end_id=1).toPandas()
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for keys, at, lengths in ((["doc_id"], "start", {i: len(x) for i, x in ids.items()}), (["sequence_id"], "offset", None)):
        for key, group in pieces.sort_values(at).groupby(keys):
            ends = group["length"].cumsum()
            assert group[at].tolist() == [0, *ends.tolist()[:-1]]
            assert ends.iloc[-1] == lengths[key[0]] if lengths else ends.iloc[-1] <= group["context"].iloc[0]
    assert set(pieces["doc_id"]) == set(ids)
    # Three tasks pack the documents, but only the last group of a context may have few sequences.
    grouped = packing.pack_documents(docs, vocabulary, end_id=1, step_tokens=4096).toPandas()
    sizes = grouped.groupby(["context", "step_group"])["sequence_id"].nunique().reset_index()
    for context, groups in sizes.groupby("context"):
        assert (groups.sort_values("step_group")["sequence_id"].iloc[:-1] == 4096 // context).all()
    assert grouped.groupby("step_group")["context"].nunique().max() == 1
    assert packing.pack_documents(empty, vocabulary, end_id=1).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_overlap(spark, docs, texts, empty, block_bytes):
    long = texts[12 + 3]
    items = spark.createDataFrame([("b", " ".join(long.split()[3:20])), ("a", "A, b: C"), ("c", None), ("a", "a b c"),
                                   ("d", "not there at all")], "item_id string, text string")
    got = by_id(decontamination.benchmark_overlap(docs, items, block_bytes=block_bytes), "n_words", "hit_words", "items")
    windows = decontamination.item_windows([(r["item_id"], r["text"] or "") for r in items.collect()], 10)
    for i, t in texts.items():
        words, hit, found = decontamination.words_of(t or ""), set(), set()
        for w, of in windows.items():
            for s in range(len(words) - len(w) + 1):
                if tuple(words[s:s + len(w)]) == w:
                    hit, found = hit | set(range(s, s + len(w))), found | of
        assert got[i] == (len(words), sorted(hit), sorted(found))
    assert decontamination.benchmark_overlap(empty, items).count() == 0
    assert all(not r["items"] for r in decontamination.benchmark_overlap(docs, items.limit(0)).collect())


@pytest.mark.parametrize("compared", [64, 1])
def test_fingerprint_links(spark, compared):
    r = random.Random(1)
    prints = [0]
    for _ in range(60):
        near = r.choice(prints) if r.random() < 0.7 else r.getrandbits(64)
        prints.append(near ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ (1 << r.randrange(64) if r.random() < 0.4 else 0))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(x,) for x in set(signed)], "fingerprint bigint"), 2, compared)
    labels = {x["node"]: x["label"] for x in simhash.min_label_components(found).collect()}
    parent = {x: x for x in signed}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, x in zip(prints, signed, strict=True):
        for b, y in zip(prints, signed, strict=True):
            if (a ^ b).bit_count() <= 2:
                parent[max(root(x), root(y))] = min(root(x), root(y))
    assert {x: labels.get(x, x) for x in signed} == {x: root(x) for x in signed}


def test_simhash_of_documents(docs, texts, empty):
    def plain(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert {i: x[0] % (1 << 64) for i, x in got.items()} == {i: plain(t or "") for i, t in texts.items()}
    assert got[3][1] == got[4][1] == got[5][1] == 3 and got[16][1] == 15
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("frequent", [1024, 1])
def test_repeated_words_and_bytes(docs, texts, empty, frequent, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    seen, times, words_want, bytes_want = set(), collections.Counter(), {}, {}
    for i, t in texts.items():
        words, data = (t or "").encode().split(), (t or "").encode()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        words_want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
        times.update(data[s:s + 200] for s in range(len(data) - 199))
    for i, t in texts.items():
        data = np.frombuffer((t or "").encode(), np.uint8)
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 199):
            gone[s:s + 200] |= times[data[s:s + 200].tobytes()] > 1
        bytes_want[i] = (len(data), int(gone.sum()), data[~gone].tobytes())
    assert by_id(substring_dedup.remove_repeated_passages(docs), "n_words", "n_removed", "text") == words_want
    got = by_id(suffix_dedup.remove_repeated_bytes(docs), "n_bytes", "n_removed", "kept")
    assert {i: (*x[:2], bytes(x[2])) for i, x in got.items()} == bytes_want
    assert substring_dedup.remove_repeated_passages(empty).count() == suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_deep_shallow_order_and_automaton():
    r = random.Random(3)
    texts = [bytes(r.choice(b"ab") for _ in range(r.randrange(12))) for _ in range(300)]
    for shallow in (0, 8):
        order = suffix_dedup.deep_shallow_order(texts, shallow=shallow)
        assert sorted(order) == list(range(300)) and [texts[i] for i in order] == sorted(texts)
    automaton, reference = substring_dedup.SuffixAutomaton(), [t.decode() for t in texts[:40]]
    for t in reference:
        automaton.add(list(t))
    for t in texts[40:]:
        t = t.decode()
        want = [max(n for n in range(i + 2) if any(t[i + 1 - n:i + 1] in x for x in reference)) for i in range(len(t))]
        assert list(automaton.matches(list(t))) == want


def test_repeated_lines(spark, empty):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, "a\nb\nc\nd\ne"), (6, "\n\n\n\nq"), (7, "\n\n\n\nr")]
    got = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")), "n_removed", "text")
    assert got == {1: (0, rows[0][1]), 2: (3, "x\ny"), 3: (0, "b\nc"), 4: (0, ""), 5: (5, ""), 6: (0, rows[5][1]), 7: (0, rows[6][1])}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_short_documents(spark):
    rows = [(1, "a\nb"), (2, "a"), (3, "a\nb"), (4, "a\nb\nc"), (5, "a"), (6, "b\na"), (7, None), (8, ""), (9, " \n"), (10, " \n"),
            (11, "a\nb\n"), (12, "a\nb")]
    got = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")), "n_removed", "text")
    assert got == {i: (0, t or "") for i, t in rows} | {3: (2, ""), 5: (1, ""), 12: (2, "")}


def test_languages(spark, empty):
    r = random.Random(2)
    parts = {"x1": ["ba", "na", "mo", "lu"], "y1": ["sté", "krü", "vlo", "zig"]}
    rows = [(i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(["x1", "y1"] * 60)]
    labelled = spark.createDataFrame(rows + [(900, None, "x1"), (901, "bana", None)], "doc_id bigint, text string, lang string")
    models = language_id.train_models(labelled)
    asked = [(1, "Banamo lunaba"), (2, "krüvlo 12 ZIGSTÉ"), (3, None), (4, "12 !?"), (5, "щжюя " * 200)]
    got = by_id(language_id.identify_languages(spark.createDataFrame(asked, "doc_id bigint, text string"), models),
                "lang_pred", "rejected", "score")
    assert got[1][:2] == ("x1", False) and got[2][:2] == ("y1", False)
    assert got[3] == got[4] == ("und", True, 0.0) and got[5][1] and all(0 <= x[2] <= 1 for x in got.values())
    nothing = language_id.train_models(empty)
    assert by_id(language_id.identify_languages(labelled.limit(1), nothing), "lang_pred") == {0: ("und",)}


def test_every_labelled_language_has_a_model(spark):
    # Made-up languages, each with three letters of its own.
    texts = {f"l{k}": " ".join(3 * ["".join(chr(0x4E00 + 3 * k + i) for i in range(3))]) for k in range(230)}
    rows = [(20 * k + i, text, lang) for k, (lang, text) in enumerate(texts.items()) for i in range(1 + k % 12)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(labelled, language_id.train_models(labelled))
    assert by_id(found, "lang_pred", "rejected") == {i: (lang, False) for i, _, lang in rows}


def test_url_rules_and_templates(spark):
    rows = [(1, "http://a.Example.NET/en/1?x"), (2, "https://b.net#/en/"), (3, "http://x.example.com/de/9"), (4, None),
            (5, "no-scheme/en"), (6, "http://y.org/fr/"), (7, "http://notexample.net/en/1"), (8, "http://b.net"),
            *((100 + i, f"http://shop.com/spam/{i}.html") for i in range(60)),
            *((200 + i, f"http://shop.com/news/{i}.html") for i in range(60))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    labels = spark.createDataFrame([(i, i >= 200) for i in range(110, 260)], "page_id bigint, good boolean")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, labels).collect()}
    assert len(got) == len(rows)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(1, 9)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("b.net", "", None), ("x.example.com", "/de/9", "example.com/de/"),
        ("", "", None), ("", "", None), ("y.org", "/fr/", "org/fr/"), ("notexample.net", "/en/1", "net/"), ("b.net", "", None)]
    assert {got[i]["verdict"] for i in range(100, 160)} == {"block"} and {got[i]["verdict"] for i in range(200, 260)} == {"allow"}
    assert got[100]["template"] == "shop.com/spam/*"
    assert url_filter.judge_urls(pages.limit(0), labels).count() == 0


def test_url_templates_of_deep_paths(spark):
    deep = "/".join("abcdefghi")
    rows = [(i, f"http://shop.com/{deep}/{'news' if i % 2 else 'spam'}/{i}.html") for i in range(120)] + [(500, "http://shop.com/a")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(100)], "page_id bigint, good boolean")
    got = {r["page_id"]: (r["template"], r["verdict"]) for r in url_filter.judge_urls(pages, labels).collect()}
    assert len(got) == len(rows) and got[500][1] == "allow"
    assert {got[i] for i in range(0, 120, 2)} == {(f"shop.com/{deep}/spam/*", "block")}
    assert {got[i] for i in range(1, 120, 2)} == {(f"shop.com/{deep}/news/*", "allow")}
