"""Token ids of whole texts, as packed little-endian 32-bit integers.

Both supported vocabularies split texts before every space and every line, so
a text's ids are those of its pieces in a row.  Each worker encodes a piece with
the ``tokenizers`` library and looks it up when it comes again.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain

#: Pieces that a worker remembers (about 170 bytes each); beyond them it forgets those that came only once.
PIECES_KEPT = 1_000_000


class PieceEncoder:
    def __init__(self, tokenizer_json: str, pieces_kept: int = PIECES_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces_kept = pieces_kept
        self.known: dict[str, bytes | None] = {}
        self.came_again: set[str] = set()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not known yet, each after the space or line end that it had before it."""
        if len(self.known) > self.pieces_kept:
            self.known = {x: self.known[x] for x in self.came_again} if len(self.came_again) < self.pieces_kept // 2 else {}
            self.came_again = set()
        new = pieces.difference(self.known)
        self.came_again |= pieces - new
        self.known.update(zip(new, self._encode([x if x[:1] == "\n" else f" {x}" for x in new]), strict=True))
        self.known.update((x, None) for x in new if not x or (x[0].isspace() and x[0] != "\n"))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.

        White space in a row belongs together, so texts that have it at a cut
        are encoded as a whole.
        """
        pieces = [_pieces(text) for text in texts]
        self._learn(set(chain.from_iterable(p[1:] for p in pieces)))
        firsts = self._encode([p[0] for p in pieces])
        out = []
        for text, first, rest in zip(texts, firsts, pieces, strict=True):
            try:
                out.append(first + b"".join(map(self.known.__getitem__, rest[1:])))
            except TypeError:
                out.extend(self._encode([text]))
        return out


def _pieces(text: str) -> list[str]:
    """The text cut before every space and line; an empty piece stands for white space in a row."""
    if "\n\n" not in text:
        return text.replace("\n", " \n").split(" ")
    return [text[:0], ""] if " \n" in text else text.split(" ")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, pieces_kept: int = PIECES_KEPT) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    return PieceEncoder(tokenizer_json, pieces_kept)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, which tasks get with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()
