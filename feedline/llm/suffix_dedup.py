"""Removal of byte passages that occur more than once, with sparse suffix arrays.

Texts that share an anchor (see ``repeats``) are sorted by what follows it, by
the deep-shallow method: multikey quicksort orders them to a shallow depth, and
blind tries order the groups that are still equal there.  The order gives the
common length to the right of the anchor for every pair; with the common length
to the left, it says which passages around the anchor are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from feedline.llm.repeats import Units, covered, repeated_passages, with_runs
from feedline.llm.shared import documents_of, map_rows

GRAM_BYTES = 32
#: Bytes up to which multikey quicksort works, in steps of KEY_BYTES.
SHALLOW_BYTES = 64
KEY_BYTES = 8


def common_start(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def common_end(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[len(a) - n:], "little") ^ int.from_bytes(b[len(b) - n:], "little")
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Orders texts with long common starts; a node keeps only where its texts differ."""

    def __init__(self, text: bytes, number: int):
        self.root: tuple = (text, [number])

    def add(self, text: bytes, number: int) -> None:
        path, node = [], self.root
        while isinstance(node[1], dict):  # blindly: only the bytes where texts differ are looked at
            key = text[node[0]:node[0] + 1]
            path.append((node, key))
            node = node[1].get(key) or next(iter(node[1].values()))
        leaf, same = node, common_start(text, node[0])
        if same == len(text) == len(leaf[0]):
            leaf[1].append(number)
            return
        above, node = None, self.root
        for step, key in path:  # down again, to where the text leaves the trie
            if step[0] > same:
                break
            if step[0] == same:
                step[1][key] = (text, [number])
                return
            above, node = (step, key), step[1].get(key)
        new = (same, {leaf[0][same:same + 1]: node, text[same:same + 1]: (text, [number])})
        if above:
            above[0][1][above[1]] = new
        else:
            self.root = new

    def numbers(self) -> Iterator[int]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node[1], dict):
                stack += [node[1][key] for key in sorted(node[1], reverse=True)]
            else:
                yield from node[1]


def deep_shallow_order(texts: list[bytes], depth: int = 0, shallow: int = SHALLOW_BYTES) -> list[int]:
    """The numbers of ``texts`` in their sorted order."""
    order: list[int] = []
    stack = [(list(range(len(texts))), depth)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow:
            trie = BlindTrie(texts[group[0]], group[0])
            for number in group[1:]:
                trie.add(texts[number], number)
            order += trie.numbers()
        else:
            keys = {i: texts[i][depth:depth + KEY_BYTES] for i in group}
            pivot = keys[group[len(group) // 2]]
            same = [i for i in group if keys[i] == pivot]
            ended = len(pivot) < KEY_BYTES
            stack.append(([i for i in group if keys[i] > pivot], depth))
            stack += [([i], depth) for i in reversed(same)] if ended else [(same, depth + KEY_BYTES)]
            stack.append(([i for i in group if keys[i] < pivot], depth))
    return order


def repeats_in_group(group: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of passages (doc_id, start, stop) that another segment of the group has too."""
    kinds: dict[tuple[int, bytes], list[dict]] = {}
    for row in group:
        kinds.setdefault((row["place"], row["content"]), []).append(row)
    for rows in kinds.values():
        if len(rows) > 1:
            yield from ((r["doc_id"], r["start"], r["start"] + r["passages"]) for r in rows)
    if len(kinds) == 1:
        return
    keys = list(kinds)
    order = deep_shallow_order([content[place:] for place, content in keys])
    keys = [keys[i] for i in order]
    after = [content[place:] for place, content in keys]
    right = [common_start(a, b) for a, b in zip(after, after[1:], strict=False)]
    for i, (place, content) in enumerate(keys):
        rows = kinds[place, content]
        if len(rows) > 1:
            continue
        for step in (1, -1):  # outwards in both directions; the common length only falls
            common, j = len(content), i
            while 0 <= j + step < len(keys):
                common = min(common, right[j if step == 1 else j - 1])
                j += step
                stop = place + common - window + 1
                if stop <= 0:
                    break
                start = place - common_end(content[:place], keys[j][1][:keys[j][0]])
                stop = min(stop, rows[0]["passages"])
                if start < stop:
                    yield rows[0]["doc_id"], rows[0]["start"] + start, rows[0]["start"] + stop


_BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def read_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begins = np.arange(len(data))
    return _BYTE_HASHES[np.frombuffer(data, np.uint8)], begins, begins + 1


def byte_units(window: int) -> Units:
    return Units(window=window, gram=GRAM_BYTES, read=read_bytes, clean=bytes, split=bytes, join=bytes)


def remove_repeated_bytes(docs: DataFrame, window: int = 200, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes that stay, as binary).

    Every byte goes that lies in a string of ``window`` bytes which also starts
    anywhere else, in the same document or another; no occurrence stays.  Null
    texts are empty.  Rows that repeat an id are documents of their own, so their
    texts repeat; all of them get the same result.
    """
    if window < GRAM_BYTES:
        raise ValueError(f"a window has at least {GRAM_BYTES} bytes")
    rows = documents_of(docs, id_column, text_column)
    runs = repeated_passages(rows, byte_units(window), lambda group: repeats_in_group(group, window), later_only=False)

    def keep(batches):
        for batch in batches:
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, starts, stops in zip(*(batch[c].to_pylist() for c in ("text", "starts", "stops")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(len(data), starts, stops, window)
                n_bytes.append(len(data))
                n_removed.append(int(gone.sum()))
                n_spans.append(int(gone[:1].sum() + (gone[1:] > gone[:-1]).sum()))
                kept.append(data[~gone].tobytes())
            yield {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "kept": kept}

    return map_rows(with_runs(rows, runs), keep,
                    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
