"""Token-id files: one compressed frame per document and an offset index per block.

A folder holds two Parquet tables.  ``dictionary`` has the zstandard dictionary
that all frames share and its SHA-256.  ``blocks`` has rows of up to
``DOCS_PER_BLOCK`` documents in ascending id order: ids, token counts, frame
ends (the offset index) and the frames, one after the other.  One document is
read by its block's row and its own frame alone.  Ids are stored in 2 bytes
where the vocabulary allows it.
"""

from __future__ import annotations

import hashlib
import json
import zlib

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of, map_rows, texts_of
from feedline.llm.tokens import encoder
from feedline.session import written

DOCS_PER_BLOCK = 512
BYTES_PER_BLOCK = 8 << 20
DICTIONARY_BYTES = 112_640
#: Each training sample is at most this long; longer documents give several.
SAMPLE_BYTES = 16_384
#: The training samples together are at most about this long.
ALL_SAMPLES_BYTES = 32 << 20


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for ``samples``; too little data gives their own bytes as dictionary."""
    pieces = [s[i:i + SAMPLE_BYTES] for s in samples for i in range(0, len(s), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text", sample_docs: int = 1000) -> None:
    """Encode every text, append ``end_id`` and write the files to ``path``.

    Null and empty texts are stored as the end id alone.  Rows that repeat an
    id are all stored.  The dictionary is trained on about ``sample_docs``
    documents, chosen by a hash of their ids.  Rows without an id come first in
    the files and can only be read with all others.
    """
    spark = docs.sparkSession
    rows = documents_of(docs, id_column, text_column)
    vocabulary = json.loads(tokenizer_json)
    top = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
    kind = "<u2" if top < 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def serialized(texts):
        return [np.frombuffer(ids + end, "<u4").astype(kind).tobytes() for ids in encoder(tokenizer_json).encode(texts)]

    def train(batches):
        samples, size = [], 0
        for text in (text for batch in batches for text in texts_of(batch)):
            if size < ALL_SAMPLES_BYTES:
                samples += (one := serialized([text]))
                size += len(one[0])
        trained = train_dictionary(samples)
        yield {"bytes": [trained], "sha256": [hashlib.sha256(trained).hexdigest()]}

    spread = 1 << 40
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < spread * sample_docs // max(rows.count(), sample_docs)
    # Written first: all tasks look for the sample, and one trains on it.
    sample = written(rows.where(chosen).select("text"), "dictionary-sample").coalesce(1)
    map_rows(sample, train, "bytes binary, sha256 string").write.parquet(f"{path}/dictionary")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    trained, sha256 = (bytes(dictionary["bytes"]), dictionary["sha256"]) if dictionary else (b"", "")

    def blocks(batches):
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained))
        shard, number, held = TaskContext.get().partitionId(), 0, []

        def block():
            # Ids are in order, after rows without one.
            first = next((x[0] for x in held if x[0] is not None), None)
            return {"shard": [shard], "block": [number], "first_id": [first], "last_id": [held[-1][0]],
                    "doc_ids": [[x[0] for x in held]], "n_tokens": [[x[1] for x in held]],
                    "ends": [np.cumsum([len(x[2]) for x in held])], "frames": [b"".join(x[2] for x in held)],
                    "id_bytes": [int(kind[-1])], "dictionary_sha256": [sha256]}

        size = 0
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for start in range(0, len(ids), DOCS_PER_BLOCK):
                part = slice(start, start + DOCS_PER_BLOCK)
                texts = batch["text"][part].to_pylist()
                for doc_id, data in zip(ids[part], serialized(texts), strict=True):
                    held.append((doc_id, len(data) // int(kind[-1]), compressor.compress(data)))
                    size += len(held[-1][2])
                    if len(held) == DOCS_PER_BLOCK or size > BYTES_PER_BLOCK:
                        yield block()
                        number, held, size = number + 1, [], 0
        if held:
            yield block()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, blocks, "shard int, block int, first_id bigint, last_id bigint, doc_ids array<bigint>, "
             "n_tokens array<bigint>, ends array<bigint>, frames binary, id_bytes int, dictionary_sha256 string",
             ).write.option("compression", "none").parquet(f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[bytes, str]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    found = (bytes(row["bytes"]), row["sha256"]) if row else (b"", "")
    if row and hashlib.sha256(found[0]).hexdigest() != found[1]:
        raise ValueError(f"the dictionary in {path} doesn't match its hash")
    return found


def _frames(batches, trained: bytes, sha256: str):
    """(row of the block, position, ids as packed 32-bit integers) of each document."""
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    for batch in batches:
        for i in range(len(batch["shard"])):
            row = {k: v[i].as_py() for k, v in batch.items()}
            if row["dictionary_sha256"] != sha256:
                raise ValueError("a block was written with another dictionary")
            begin = 0
            for k, stop in enumerate(row["ends"]):
                ids = np.frombuffer(reader.decompress(row["frames"][begin:stop]), f"<u{row['id_bytes']}")
                yield row, k, ids.astype("<u4").tobytes()
                begin = stop


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files' frames."""
    trained, sha256 = _dictionary(spark, path)
    stored = spark.read.parquet(f"{path}/blocks")

    def digests(batches):
        held: list[tuple] = []
        before: dict[tuple, int] = {}
        for row, k, ids in _frames(batches, trained, sha256):
            key = row["shard"], row["block"]
            start = before.pop(key, 0)
            before[key] = start + len(ids) // 4
            held.append((*key, row["doc_ids"][k], start, len(ids) // 4, zlib.crc32(ids)))
            if len(held) == 10_000:
                yield dict(zip(("shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"), zip(*held), strict=True))
                held = []
        if held:
            yield dict(zip(("shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"), zip(*held), strict=True))

    found = map_rows(stored, digests,
                     "shard int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    # The running sum over all documents: blocks within their shard, then one row per shard.
    sizes = stored.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    blocks = sizes.select("shard", "block", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("block_start"))
    starts = blocks.join(shards, "shard")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """Token ids of the document ``doc_id``, one list per stored row with that id; only its frames are unpacked."""
    trained, sha256 = _dictionary(spark, path)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    at = F.posexplode("doc_ids").alias("k", "id")
    stop, begin = F.element_at("ends", F.col("k") + 1), F.when(F.col("k") == 0, 0).otherwise(
        F.element_at("ends", F.greatest("k", F.lit(1))))
    rows = (spark.read.parquet(f"{path}/blocks")
            .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
            .select("frames", "ends", "id_bytes", "dictionary_sha256", at).where(F.col("id") == doc_id)
            .select(F.substring("frames", begin.cast("int") + 1, (stop - begin).cast("int")).alias("frame"),
                    "id_bytes", "dictionary_sha256"))
    found = []
    for row in rows.toLocalIterator():
        if row["dictionary_sha256"] != sha256:
            raise ValueError("a block was written with another dictionary")
        found.append(np.frombuffer(reader.decompress(bytes(row["frame"])), f"<u{row['id_bytes']}").tolist())
    return found
