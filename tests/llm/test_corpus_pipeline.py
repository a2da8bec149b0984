"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import collections

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Made up for these tests: two languages of a few syllables each.
PLAIN = {"x1": "bana momo luba nalu bamo lulu naba moba", "y1": "stékrü vlozig krüvlo zigsté vlosté zigkrü krükrü zigvlo"}


def table(spark, rows):
    """Documents from (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "made up", len(t)) for i, t, lang in rows], SCHEMA).repartition(3)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return collections.Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_language_stage_keeps_each_row_once(spark):
    rows = [(i, " ".join(PLAIN[lang].split()[k % 5:]), lang)
            for k, (i, lang) in enumerate([(None, "x1"), (7, "y1"), (7, "x1"), (None, "y1")] * 30)]
    docs = table(spark, [*rows, (7, "щжюя " * 200, None), (None, "12 !?", None)])
    assert kept(corpus_pipeline.known_languages(spark, docs, "")) == collections.Counter(r[:2] for r in rows)


def test_line_stage_tells_rows_apart(spark):
    rows = [(None, "a\nb\nc\nown"), (None, "d\ne\nf"), (5, "a\nb\nc\nx"), (5, "g\nh\ni"), (5, "j\nk\nl"), (9, "g\nh\ni\ny")]
    got = corpus_pipeline.without_repeated_lines(spark, table(spark, [(*r, "x1") for r in rows]), "")
    assert kept(got) == collections.Counter(
        [(None, "own"), (None, "d\ne\nf"), (5, "a\nb\nc\nx"), (5, "g\nh\ni"), (5, "j\nk\nl"), (9, "y")])


def test_near_copy_stage_tells_rows_apart(spark):
    one, two, three = PLAIN["x1"], PLAIN["y1"], "quite another text with words of its own"
    rows = [(None, one), (4, one), (4, two), (4, two), (None, three), (None, three)]
    got = corpus_pipeline.one_of_near_copies(spark, table(spark, [(*r, "x1") for r in rows]), "")
    assert kept(got) == collections.Counter([(4, one), (4, two), (None, three)])


def test_benchmark_stage_tells_rows_apart(spark, tmp_path):
    item = "which of these made up words stand in an item of the benchmark"
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item}"), (None, "clean"), (3, item), (3, "clean too"), (3, "clean too")]
    got = corpus_pipeline.without_benchmarks(spark, table(spark, [(*r, "x1") for r in rows]), str(tmp_path))
    assert kept(got) == collections.Counter([(None, "clean"), (3, "clean too"), (3, "clean too")])
