"""Removal of word passages that occur earlier in the corpus, with suffix automata.

A suffix automaton holds every run of words of its reference texts.  Documents
are streamed through it, which gives for each word the length of the longest
match that ends there; where it reaches the window, the passage is a repeat.

The reference is cut into shards of passages with a common anchor (see
``repeats``), each small enough for one task.  A shard's automaton meets exactly
the passages that can occur in it, so it isn't sent to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from feedline.llm.repeats import Units, covered, repeated_passages, with_runs
from feedline.llm.shared import documents_of, map_rows


class SuffixAutomaton:
    """All runs of words of the texts that were added."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is one word longer than that of ``state``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that a reference text has."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def earlier_passages(group: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of passages (doc_id, start, stop) that an earlier segment of the group has; rows of one id are one document."""
    reference, added, waiting, before = SuffixAutomaton(), set(), None, None
    for row in group:
        here = row["doc_id"], row["start"]
        if here == before:
            continue
        before = here
        if row["content"] in added:
            yield *here, row["start"] + row["passages"]
            continue
        if waiting is not None:
            reference.add(waiting)
        added.add(row["content"])
        waiting = row["content"].split(b" ")
        if len(added) > 1:
            for i, length in enumerate(reference.matches(waiting)):
                if length >= window:
                    start = row["start"] + i - window + 1
                    yield row["doc_id"], start, start + 1


_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(1 << bits, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def read_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word of a text, and where the words begin and end.

    A word's number is a polynomial of its bytes, taken from running sums over the whole text.
    """
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _SPACES[codes], [True]])
    begins, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    powers, inverses = _powers(max(16, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[codes] * powers[:len(codes)])])
    return (sums[ends] - sums[begins]) * inverses[begins], begins, ends


def one_space(piece: bytes) -> bytes:
    return b" ".join(piece.split())


def word_units(window: int) -> Units:
    """Words are runs of characters other than ASCII white space, unchanged."""
    return Units(window=window, gram=4, read=read_words, clean=one_space, split=bytes.split, join=b" ".join)


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, text (the words that stay, joined by one space).

    A passage of ``window`` words goes if it also starts earlier: in a document
    with a smaller id, or further up in the same one.  Null texts have no words.
    Rows that repeat an id count as one document.  Shorter documents stay whole.
    """
    if window < 4:
        raise ValueError("a window has at least 4 words")
    rows = documents_of(docs, id_column, text_column)
    runs = repeated_passages(rows, word_units(window), lambda group: earlier_passages(group, window), later_only=True)

    def keep(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, stops in zip(*(batch[c].to_pylist() for c in ("text", "starts", "stops")), strict=True):
                words = text.encode().split()
                gone = covered(len(words), starts, stops, window)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode())
            yield {"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": kept}

    return map_rows(with_runs(rows, runs), keep, "doc_id bigint, n_words bigint, n_removed bigint, text string")
