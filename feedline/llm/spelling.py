"""Spelling variants of words: which words differ by one letter, and which of them is the usual form.

The vocabulary is searched with pairs of FM-indexes, one over the words and one
over the words written backwards, each word between delimiters.  Two words one
edit apart have an equal first or second half.  The index of words matches the
second half exactly from the delimiter on and goes on through the first half
with one error; the index of backward words does the same from the other side.
In both, a match is an interval of suffix ranks, and a whole word with its
delimiters is an interval of one.

Words that can match share their last (first) letters, so Spark deals the
vocabulary out by them.  An index holds about ``WORDS_AT_ONCE`` words; where more
share their letters, every part of them is asked about all.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import documents_of
from feedline.session import written

LETTERS = r"[a-zÀ-ÿ]+"
#: Words in one index, and words that it is asked about in one go.
WORDS_AT_ONCE = 32_768
ASKED_AT_ONCE = 8_192


class WordIndex:
    """An FM-index over different words, each between delimiters; words hold no NUL."""

    def __init__(self, words: list[str]):
        self.words = sorted(set(words))
        codes, _ = _codes(self.words)
        self.alphabet, self.text = np.unique(codes, return_inverse=True)
        n, delimiter = len(self.text), self.text == 0
        # The delimiter before the k-th word has rank k; the last delimiter stands before the first word.
        rank = self.text + len(self.words)
        rank[delimiter] = np.arange(1, len(self.words) + 1) % max(1, len(self.words))
        reach, top = 1, len(self.words) + len(self.alphabet)
        while True:
            order = np.argsort(key := rank * (top + 1) + np.roll(rank, -reach), kind="stable")
            new = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            rank = np.empty_like(rank)
            rank[order] = new
            if not n or new[-1] == n - 1:
                break
            reach, top = 2 * reach, n
        #: The letter before each suffix, in the order of the suffixes.
        self.before = self.text[order - 1]
        places = np.argsort(self.before, kind="stable")
        #: (letter, rank) of every entry of ``before``, sorted: a search in it is one step of the backward search.
        self.steps = self.before[places] * (n + 1) + places
        last = np.where(np.diff(self.before[places], prepend=-1) == 0, np.roll(places, 1), -1)
        #: Where the letter of each entry of ``before`` stood last.
        self.previous = np.empty_like(places)
        self.previous[places] = last

    def extend(self, letters, low, high):
        """Ranks of the suffixes that start with a letter followed by a match in [low, high)."""
        start = letters * (len(self.text) + 1)
        return np.searchsorted(self.steps, start + low), np.searchsorted(self.steps, start + high)

    def letters_before(self, low, high):
        """(index of the interval, letter) for every different letter that stands before its matches."""
        size, kinds = high - low, len(self.alphabet)
        wide = np.flatnonzero(size > 2 * kinds)
        all_of, any_letter = np.repeat(wide, kinds), np.tile(np.arange(kinds), len(wide))
        narrow = np.flatnonzero(size <= 2 * kinds)
        of = np.repeat(narrow, size[narrow])
        at = np.arange(len(of)) - np.repeat(np.cumsum(size[narrow]) - size[narrow], size[narrow]) + low[of]
        first = self.previous[at] < low[of]
        return np.concatenate([all_of, of[first]]), np.concatenate([any_letter, self.before[at[first]]])

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(index in ``asked``, index in ``words``) of words one edit away, with the second half of the asked one.

        An edit within a run of equal letters can be made anywhere in it; only the place at its start counts.
        """
        codes, starts = _codes(asked)
        at = np.searchsorted(self.alphabet, codes)
        letters = np.where(self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes, at, len(self.alphabet))
        left = np.diff(np.append(starts, len(codes))) - 1
        exact_until = left - left // 2
        who, low, high = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words))

        def next_letter(who, left):
            return np.where(left > 0, letters[starts[who] + left - 1], 0)

        changed = []
        while len(who):
            branch = np.flatnonzero(left <= exact_until[who])
            b_who, b_left, b_low, b_high = who[branch], left[branch], low[branch], high[branch]
            wanted = next_letter(b_who, b_left)
            # Leave the next letter out, unless the one after it is the same.
            out = np.flatnonzero((b_left > 0) & (wanted != next_letter(b_who, b_left - 1)))
            changed.append((b_who[out], b_left[out] - 1, b_low[out], b_high[out]))
            # Another letter instead of the next one, or before it.
            of, other = self.letters_before(b_low, b_high)
            other_than = (other != 0) & (other != wanted[of])
            of, other = of[other_than], other[other_than]
            o_low, o_high = self.extend(other, b_low[of], b_high[of])
            there = o_low < o_high
            of, o_low, o_high = of[there], o_low[there], o_high[there]
            changed.append((b_who[of], b_left[of], o_low, o_high))
            instead = b_left[of] > 0
            changed.append((b_who[of][instead], b_left[of][instead] - 1, o_low[instead], o_high[instead]))
            go = left > 0
            who, left = who[go], left[go]
            low, high = self.extend(next_letter(who, left), low[go], high[go])
            who, left, low, high = (x[low < high] for x in (who, left - 1, low, high))

        who, left, low, high = (np.concatenate(x) for x in zip(*changed, strict=True))
        asked_found, words_found = [], []
        while len(who):
            low, high = self.extend(next_letter(who, left), low, high)
            there = low < high
            who, left, low, high = who[there], left[there], low[there], high[there]
            whole = left == 0
            asked_found.append(who[whole])
            words_found.append(low[whole])
            who, left, low, high = who[~whole], left[~whole] - 1, low[~whole], high[~whole]
        none = np.empty(0, np.int64)
        return np.concatenate([none, *asked_found]), np.concatenate([none, *words_found])


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, a NUL after each, and where each word starts."""
    codes = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), "<u4").astype(np.int64)
    return codes, np.append(0, np.flatnonzero(codes == 0)[:-1] + 1)[:len(words)]


def document_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, word) for every run of letters, A-Z in lower case; a null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents_of(docs, id_column, text_column).select(
        "doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def near_words(vocabulary: DataFrame, least_length: int, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """(word, near, near_n) for all words of ``vocabulary`` (word, n) that are one edit apart.

    Words must be different and have ``least_length`` code points at least.
    """
    sides = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).select(
        F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "n", "backward")
    half = least_length // 2
    rows = sides.withColumn("ending", F.substring("word", -half, half) if half else F.lit(""))
    crowds = rows.groupBy("backward", "ending").agg(
        F.ceil(F.count(F.lit(1)) / words_at_once).cast("int").alias("parts"))
    groups = vocabulary.count() // words_at_once + 1
    dealt = rows.join(crowds, ["backward", "ending"]).select(
        "word", "n", "backward", F.pmod(F.xxhash64("ending"), F.lit(groups)).alias("group"),
        F.pmod(F.xxhash64("word"), F.col("parts")).alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(pdf):
        held = pdf[pdf["own"] == pdf["part"]]
        if held.empty:
            return pdf.head(0)[["word", "n"]].assign(near="")[["word", "near", "n"]].rename(columns={"n": "near_n"})
        counts, index = dict(zip(held["word"], held["n"], strict=True)), WordIndex(held["word"].tolist())
        asked, backward, found = pdf["word"].tolist(), bool(pdf["backward"].iloc[0]), []
        for start in range(0, len(asked), ASKED_AT_ONCE):
            found += [(asked[start + a], index.words[w]) for a, w in
                      zip(*index.near(asked[start:start + ASKED_AT_ONCE]), strict=True)]
        turn = slice(None, None, -1) if backward else slice(None)
        return type(pdf)([(a[turn], w[turn], counts[w]) for a, w in found], columns=["word", "near", "near_n"])

    return dealt.groupBy("backward", "group", "part").applyInPandas(
        search, "word string, near string, near_n bigint").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead when followed to the last."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per different word: word, form, root, n, n_near, form_n.

    ``words`` has the column word and a row for every occurrence.  Words of ``least_length`` code
    points that occur ``least_count`` times take part.  ``form`` is the most
    frequent word one edit away (of equals the first in code-point order) if it
    occurs ``times`` as often; ``root`` follows forms to the last.  Null words
    are passed over, and an empty table gives no rows.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    vocabulary = written(counted, "vocabulary")
    nearest = near_words(vocabulary, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    judged = written(vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
