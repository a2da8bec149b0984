"""The operators applied to the whole tables of a folder.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each a Parquet file or
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import (decontamination, exact_dedup, language_id, lexical_search, line_dedup, packing, simhash,
                          substring_dedup, suffix_dedup, token_files, url_filter, vector_search)
from feedline.llm.tokens import read_tokenizer
from feedline.session import new_run_folder

#: Documents whose id's CRC-32 leaves this remainder are kept from training, to measure the result.
FOLDS, HELD_OUT = 5, 0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The last number in a url's path is the document it shows; that document's
    labels say whether the page is good (of quality and not toxic).
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    _, path = url_filter.url_parts(F.col("url"))
    shown = pages.select("page_id", F.regexp_extract(path, r"(\d+)\D*$", 1).try_cast("bigint").alias("doc_id"))
    labels = _table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return url_filter.judge_urls(pages, shown.join(labels, "doc_id").select("page_id", "good"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read back each one's place, length and checksum."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_index(spark, path)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    found = decontamination.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without strings of 200 bytes that occur more than once."""
    found = suffix_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models that a fifth of the documents had no part in."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    models = language_id.train_models(docs.where(~held_out))
    return language_id.identify_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups that near ones form."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of three lines that occur earlier."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 20 words that occur earlier."""
    found = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth one."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
