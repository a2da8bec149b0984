"""Packing of documents into training sequences of several context sizes.

Every task packs the documents it reads, so nothing is shuffled.  A document
longer than the largest context first fills whole sequences of that size.  What
is left goes to the tier of the smallest context that holds it.  Each tier is
packed from the longest down: a piece opens a sequence, and its gap is filled
with pieces of the same and of shorter tiers, the last one cut to fit.  Only a
task's last sequence can stay short.  Sequences of one context size are counted
over all tasks and form step groups with equal numbers of tokens.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of, map_rows
from feedline.llm.tokens import PIECES_KEPT, encoder
from feedline.session import written

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 65_536
#: Documents that a task encodes before it packs them.
DOCS_HELD = 512

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, context int, task int, place bigint")


class Packer:
    """Sequences from documents that arrive in blocks; see the module's text for the order of work."""

    def __init__(self, contexts: tuple[int, ...], task: int):
        self.contexts, self.task, self.next_id = sorted(contexts, reverse=True), task, task << 36
        self.tiers: list[deque] = [deque() for _ in self.contexts]
        self.made = dict.fromkeys(self.contexts, 0)
        self.out = []

    def _route(self, piece: tuple) -> None:
        """A piece (document, start, length) goes to the smallest context that holds it."""
        fit = max(i for i, size in enumerate(self.contexts) if piece[2] <= size)
        self.tiers[fit].append(piece)

    def _close(self, pieces: list[tuple], context: int) -> None:
        offset = 0
        for (doc_id, ids), start, length in pieces:
            self.out.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                             self.next_id, offset, context, self.task, self.made[context]))
            offset += length
        self.made[context] += 1
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        doc, largest, n = (doc_id, ids), self.contexts[0], len(ids) // 4
        whole = n - n % largest
        for start in range(0, whole, largest):
            self._close([(doc, start, largest)], largest)
        if n > whole:
            self._route((doc, whole, n - whole))

    def pack(self, last: bool = False) -> None:
        """Make full sequences of what is held; with ``last`` also the one that can't be filled."""
        for i, context in enumerate(self.contexts):
            while self.tiers[i]:
                pieces, gap = [], context
                for tier in self.tiers[i:]:
                    while gap and tier:
                        doc, start, length = tier.popleft()
                        taken = min(gap, length)
                        pieces.append((doc, start, taken))
                        gap -= taken
                        if taken < length:
                            self._route((doc, start + taken, length - taken))
                if gap and not last:
                    for piece in pieces:
                        self._route(piece)
                    return
                if gap:
                    fit = min(size for size in self.contexts if size >= context - gap)
                    self._close(pieces, fit)
                else:
                    self._close(pieces, context)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS,
                   id_column: str = "doc_id", text_column: str = "text", step_tokens: int = STEP_TOKENS,
                   pieces_kept: int = PIECES_KEPT) -> DataFrame:
    """One row per piece of a document: where its ids start in the document and where they lie in a sequence.

    Null and empty texts are packed as the end id alone.  Rows that repeat an
    id are packed as documents of their own.  An empty table gives no rows.
    Each id of a document lies in exactly one piece; offsets within a sequence
    have no gaps.  ``step_group`` numbers groups of sequences of one context that
    have ``step_tokens`` tokens together; only the last group of a context can
    have fewer.  ``pieces_kept`` bounds the workers' memory for known text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        packer = Packer(contexts, TaskContext.get().partitionId())
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for at in range(0, len(doc_ids), DOCS_HELD):
                texts = batch["text"][at:at + DOCS_HELD].to_pylist()
                for doc_id, ids in zip(doc_ids[at:at + DOCS_HELD], encoder(tokenizer_json, pieces_kept).encode(texts), strict=True):
                    packer.add(doc_id, ids + end)
                packer.pack()
                if packer.out:
                    yield dict(zip(names, zip(*packer.out), strict=True))
                    packer.out = []
        packer.pack(last=True)
        if packer.out:
            yield dict(zip(names, zip(*packer.out), strict=True))

    pieces = written(map_rows(documents_of(docs, id_column, text_column), pack, SCHEMA), "packed-pieces")
    made = pieces.groupBy("context", "task").agg((F.max("place") + 1).alias("made"))
    before = F.sum("made").over(Window.partitionBy("context").orderBy("task")) - F.col("made")
    number = F.floor((F.col("before") + F.col("place")) / F.greatest(F.lit(1), F.floor(step_tokens / F.col("context"))))
    sizes = F.array(*[F.lit(size) for size in sorted(contexts)])
    return pieces.join(made.select("context", "task", before.alias("before")), ["context", "task"]).select(
        *[field.split()[0] for field in SCHEMA.split(", ")[:-2]],
        (number * len(contexts) + F.array_position(sizes, F.col("context")) - 1).alias("step_group"))
