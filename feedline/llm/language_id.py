"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney trigram model over the letters of
its labelled texts; other characters count as one space.  All models lie side
by side in sorted arrays of trigram, bigram and letter keys, with a column of
log-probabilities for each language, so one binary search serves them all.  A
text gets the language with the lowest cross-entropy per character.

A text is rejected if that entropy lies far above what is usual for labelled
texts of the language; short texts are allowed more.  The limit is calibrated
on labelled documents that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of, map_rows, texts_of

DISCOUNT = 0.75
#: Letters are assumed to be one of so many where none was seen.
ALPHABET = 5000
UNKNOWN = "und"
SPACE = 32
CODE_BITS = 21
LETTER = (1 << CODE_BITS) - 1
#: Characters of a text beyond which its entropy is taken as settled.
SETTLED = 400
#: A language with fewer labelled documents keeps none back from its model.
FEWEST_HELD_BACK = 10


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else that of a space."""
    return np.fromiter((i if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint32, 0x110000)


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters with a single space after each word; empty if there is no letter."""
    codes = _letters()[np.frombuffer(f"{text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    keep = codes != SPACE
    keep[1:] |= codes[:-1] != SPACE
    return codes[keep].astype(np.uint64)


def trigrams(codes: np.ndarray) -> np.ndarray:
    """Each letter packed in one integer with the two before it; a space stands before the first."""
    bits = np.uint64(CODE_BITS)
    padded = np.concatenate([np.full(2, SPACE, np.uint64), codes])
    return padded[:-2] << bits << bits | padded[1:-1] << bits | padded[2:]


@dataclass
class Table:
    """Sorted keys with a row of values for each, and the values of any other key."""
    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of each key, whether it is there)."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def get(self, keys: np.ndarray, other: float) -> np.ndarray:
        at, there = self.find(keys)
        out = np.full((len(keys), self.values.shape[1]), other)
        out[there] = self.values[at[there]]
        return out


@dataclass
class LanguageModels:
    languages: list[str]
    trigram: Table  # log P(c | ab)
    context: Table  # log of the share left to lower orders after ab
    bigram: Table  # log P(c | b)
    letter_context: Table
    letter: Table
    usual: dict[str, float] = field(default_factory=dict)
    limit: dict[str, float] = field(default_factory=dict)

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character for each language, and the number of characters."""
        codes = letters_of(text)
        if not len(codes) or not self.languages:
            return np.zeros(0), 0
        keys, times = np.unique(trigrams(codes), return_counts=True)
        at, there = self.trigram.find(keys)
        found = times[there] @ self.trigram.values[at[there]]
        if not there.all():
            found = found + times[~there] @ self._unseen(keys[~there])
        return -found / len(codes), len(codes)

    def _unseen(self, keys: np.ndarray) -> np.ndarray:
        bits = np.uint64(CODE_BITS)
        pairs = keys & np.uint64((1 << 2 * CODE_BITS) - 1)
        at, there = self.bigram.find(pairs)
        lower = self.letter_context.get(pairs >> bits, 0.0) + self.letter.get(
            pairs & np.uint64(LETTER), -np.log(ALPHABET * 10))
        lower[there] = self.bigram.values[at[there]]
        return self.context.get(keys >> bits, 0.0) + lower

    def identify(self, text: str) -> tuple[str, float, bool, float, int]:
        """(language, probability among the languages, rejected, cross-entropy, characters)."""
        entropy, n = self.entropies(text)
        if not n:
            return UNKNOWN, 0.0, True, 0.0, 0
        best = int(np.argmin(entropy))
        language = self.languages[best]
        score = 1 / np.exp(np.minimum((entropy[best] - entropy) * n, 0)).sum()
        excess = (entropy[best] - self.usual.get(language, entropy[best])) * np.sqrt(min(n, SETTLED))
        return language, float(score), bool(excess > self.limit.get(language, np.inf)), float(entropy[best]), n


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights=values, minlength=len(found))


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's trigram keys and counts."""
    languages = sorted(counts)
    bits = np.uint64(CODE_BITS)
    parts = []
    for language in languages:
        keys, n = counts[language]
        order = np.argsort(keys)
        keys, n = keys[order], n[order].astype(float)
        ab, ab_n = _sums(keys >> bits, n)
        _, ab_kinds = _sums(keys >> bits, np.ones(len(keys)))
        bc, bc_before = _sums(keys & np.uint64((1 << 2 * CODE_BITS) - 1), np.ones(len(keys)))
        b, b_n = _sums(bc >> bits, bc_before)
        _, b_kinds = _sums(bc >> bits, np.ones(len(bc)))
        c, c_before = _sums(bc & np.uint64(LETTER), np.ones(len(bc)))
        letter = (c_before - DISCOUNT + DISCOUNT * len(c) / ALPHABET) / c_before.sum()
        left_b = DISCOUNT * b_kinds / b_n
        at_b, at_c = np.searchsorted(b, bc >> bits), np.searchsorted(c, bc & np.uint64(LETTER))
        pair = (bc_before - DISCOUNT) / b_n[at_b] + left_b[at_b] * letter[at_c]
        left_ab = DISCOUNT * ab_kinds / ab_n
        parts.append({"keys": keys, "n": n, "ab": ab, "ab_n": ab_n, "left_ab": left_ab, "bc": bc, "pair": pair, "b": b,
                      "left_b": left_b, "c": c, "letter": letter,
                      "none": DISCOUNT * len(c) / ALPHABET / c_before.sum()})

    def union(name: str) -> np.ndarray:
        return np.unique(np.concatenate([p[name] for p in parts])) if parts else np.zeros(0, np.uint64)

    def column(keys: np.ndarray, own: np.ndarray, values: np.ndarray, other) -> np.ndarray:
        at, there = Table(own, values[:, None]).find(keys)
        return np.where(there, values[at] if len(values) else 0, other)

    abc, ab, bc, b, c = (union(name) for name in ("keys", "ab", "bc", "b", "c"))
    letter = [column(c, p["c"], p["letter"], p["none"]) for p in parts]
    left_b = [column(b, p["b"], p["left_b"], 1.0) for p in parts]
    left_ab = [column(ab, p["ab"], p["left_ab"], 1.0) for p in parts]
    pair = [column(bc, p["bc"], p["pair"], lb[np.searchsorted(b, bc >> bits)] * le[np.searchsorted(c, bc & np.uint64(LETTER))])
            for p, lb, le in zip(parts, left_b, letter, strict=True)]
    lower = abc & np.uint64((1 << 2 * CODE_BITS) - 1)
    triple = []
    for p, la, pa in zip(parts, left_ab, pair, strict=True):
        own = (p["n"] - DISCOUNT) / p["ab_n"][np.searchsorted(p["ab"], p["keys"] >> bits)]
        triple.append(column(abc, p["keys"], own, 0.0)
                      + la[np.searchsorted(ab, abc >> bits)] * pa[np.searchsorted(bc, lower)])

    def table(keys, columns):
        return Table(keys, np.log(np.stack(columns, axis=1)) if columns else np.zeros((0, 0)))

    return LanguageModels(languages, table(abc, triple), table(ab, left_ab), table(bc, pair), table(b, left_b),
                          table(c, letter))


def train_models(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                 id_column: str = "doc_id", docs_per_language: int = 4000, false_rejections: float = 0.001,
                 margin: float = 1.5, always_allowed: float = 0.75) -> LanguageModels:
    """Fit the models on about ``docs_per_language`` documents of each labelled language.

    The documents are chosen by a hash of their ids; a tenth of them is kept
    back to calibrate the rejection, which would reject ``false_rejections`` of
    these before ``margin`` widens the limit.  An entropy of up to
    ``always_allowed`` nats per character above the usual one is never too high
    for a long text, so few labelled documents don't make the limit tight.  A
    language with under ``FEWEST_HELD_BACK`` of them keeps none back and rejects
    nothing.  Rows without a language or a text are left out.  Without labelled
    rows there are no languages, and every text is unknown.
    """
    rows = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = rows.groupBy(F.col(language_column).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return fit({})
    spread = 1_000_000
    shares = labelled.sparkSession.createDataFrame(
        [(str(r["lang"]), -(-docs_per_language * spread // r["n"]), r["n"] < FEWEST_HELD_BACK) for r in sizes],
        "lang string, share bigint, few boolean")
    place = F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit("sample")), F.lit(spread))
    sample = rows.select(
        F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"), place.alias("place"),
        F.pmod(F.xxhash64(F.lit("part"), F.col(id_column).cast("string")), F.lit(10)).alias("part"),
    ).join(F.broadcast(shares), "lang").where("place < share").withColumn("part", F.expr("if(few, 1, part)"))

    def count(batches):
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch["lang"].to_pylist(), texts_of(batch), strict=True):
                codes = letters_of(text)
                if len(codes):
                    held.setdefault(language, []).append(trigrams(codes))
            for language, keys in held.items():
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield {"lang": [language] * len(found), "trigram": found.view(np.int64), "n": n}

    counted = map_rows(sample.where("part > 0").select("lang", "text"), count, "lang string, trigram bigint, n bigint")
    totals = counted.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    models = fit({language: (g["trigram"].to_numpy().view(np.uint64), g["n"].to_numpy())
                  for language, g in totals.groupby("lang")})

    def measure(batches):
        for batch in batches:
            found = [models.identify(text) for text in texts_of(batch)]
            yield {"lang": [x[0] for x in found], "entropy": [x[3] for x in found], "n": [x[4] for x in found]}

    seen = map_rows(sample.where("part = 0").select("text"), measure, "lang string, entropy double, n bigint")
    for language, g in seen.where("n > 0").toPandas().groupby("lang"):
        usual = float(np.average(g["entropy"], weights=np.minimum(g["n"], SETTLED)))
        excess = (g["entropy"] - usual) * np.sqrt(np.minimum(g["n"], SETTLED))
        models.usual[language] = usual
        models.limit[language] = max(always_allowed * SETTLED ** 0.5,
                                     margin * float(np.quantile(excess, 1 - false_rejections)))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score, rejected.

    ``score`` is the language's probability if all are equally likely before.
    Null texts and texts without letters are ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for batch in batches:
            found = [shared.value.identify(text) for text in texts_of(batch)]
            yield {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                   "rejected": [x[2] for x in found]}

    return map_rows(documents_of(docs, id_column, text_column), predict,
                    "doc_id bigint, lang_pred string, score double, rejected boolean")
