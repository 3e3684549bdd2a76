"""Spelling variants: words one edit apart, found in FM-indexes of the vocabulary.

Of two words one insertion, deletion or replacement apart, one half stays as it is.  The
search therefore runs in two directions.  Forward it matches a word's first half exactly
and then extends it letter by letter across the second half, allowing one error; backward
it does the same from the word's end.  A state of the search is an interval of ranks
among the sorted suffixes of the vocabulary, written as one text with a delimiter between
words.  One table lookup extends it by a letter.  The two indexes of this bidirectional
scheme are built by the same code, from the words and from the reversed words.

The vocabulary is cut into blocks by the first three letters, for the backward search by
the last three, which lie in the half that stays.  Letters shared by very many words are
spread over several blocks, and the words that start with them are looked up in each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import store

#: Words have at least this many letters, so that each half has at least ``KEY_LETTERS``.
LEAST_LETTERS = 6
KEY_LETTERS = 3
#: Runs of Latin letters once A-Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
#: Letters of vocabulary in one index.
BLOCK_LETTERS = 120_000
#: Words that search an index together.
SEARCH_WORDS = 8_192


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", least_count: int = 5) -> DataFrame:
    """``word, n``: words of at least six letters that occur ``least_count`` times in ``docs``.

    A word is a maximal run of Latin letters.  Null texts have none.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for content in batch["text"]:
                if content:
                    words.update(WORD.findall(lower_ascii(content)))
            if words:
                yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _codes(words: list[str]) -> np.ndarray:
    """The words' letters, each word followed by a 0."""
    return np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), "<u4")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order, by doubling prefixes."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    span, order = 1, np.argsort(rank, kind="stable")
    while True:
        later = np.zeros_like(rank)
        later[:-span] = rank[span:]
        joint = rank * (len(text) + 2) + later
        order = np.argsort(joint, kind="stable")
        steps = np.diff(joint[order], prepend=-1) != 0
        rank[order] = np.cumsum(steps)
        span *= 2
        if steps.all() or span >= len(text):
            return order


class States(NamedTuple):
    """Search states: who searches, and the interval of suffix ranks that it has reached."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, chosen: np.ndarray) -> States:
        return States(self.query[chosen], self.low[chosen], self.high[chosen])

    @staticmethod
    def join(parts: list[States]) -> States:
        return States(*map(np.concatenate, zip(*parts)))


class WordIndex:
    """An FM-index that extends the beginnings of words letter by letter."""

    def __init__(self, words: list[str]):
        # Each word stands reversed, so that a longer suffix is a longer beginning.
        text = np.append(np.uint32(0), _codes([w[::-1] for w in words]))
        self.letters, coded = np.unique(text, return_inverse=True)
        order = suffix_order(text)
        before = coded[order - 1]  # the letter in front of each suffix
        seen = np.zeros((len(text) + 1, len(self.letters)), dtype=np.int32)
        seen[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(seen, axis=0, out=seen)
        self.ended = seen[:, 0].copy()
        smaller = np.cumsum(seen[-1]) - seen[-1]
        #: Rank that a bound of an interval gets when its text grows by each letter.
        self.extended = seen + smaller.astype(np.int32)
        #: The words that end where a delimiter comes next, by suffix rank.
        self.word_at = (np.cumsum(coded == 0) - 1)[order[before == 0] - 1]
        self.n_words = len(words)

    def search(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searching word, indexed word) that differ by one edit after ``exact`` letters."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = _codes(words)
        code = np.minimum(np.searchsorted(self.letters, raw), len(self.letters) - 1)
        code = np.where(self.letters[code] == raw, code, -1)  # -1: a letter that the index lacks
        starts = np.cumsum(lengths + 1) - lengths - 1

        everyone = np.arange(len(words))
        right = States(everyone, np.zeros(len(words), np.int64), np.full(len(words), self.n_words + 1))
        wrong: list[States] = []  # states after their error, all at the current position
        found = []
        for at in range(int(lengths.max(initial=0)) + 1):
            open_to_error = right.only(at >= exact[right.query])
            next_wrong = []
            if len(open_to_error.query):
                low, high = self.extended[open_to_error.low], self.extended[open_to_error.high]
                row, letter = np.nonzero(low[:, 1:] < high[:, 1:])
                letter += 1
                grown = States(open_to_error.query[row], low[row, letter], high[row, letter])
                wrong.append(grown)  # a letter too many
                replaced = (at < lengths[grown.query]) & (letter != code[starts[grown.query] + at])
                next_wrong.append(grown.only(replaced))
                next_wrong.append(open_to_error.only(at < lengths[open_to_error.query]))  # one missing
            if wrong:
                states = States.join(wrong)
                over = at == lengths[states.query]
                ends = states.only(over)
                whole = self.ended[ends.low] < self.ended[ends.high]
                found.append((ends.query[whole], self.word_at[self.ended[ends.low[whole]]]))
                next_wrong.append(self._advance(states.only(~over), code, starts, at))
            wrong = next_wrong
            right = self._advance(right.only(at < lengths[right.query]), code, starts, at)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, word = map(np.concatenate, zip(*found))
        both = np.unique(query * self.n_words + word)
        return both // self.n_words, both % self.n_words

    def _advance(self, states: States, code: np.ndarray, starts: np.ndarray, at: int) -> States:
        """The states that can take their own next letter."""
        letter = code[starts[states.query] + at]
        states, letter = states.only(letter >= 0), letter[letter >= 0]
        low, high = self.extended[states.low, letter], self.extended[states.high, letter]
        return States(states.query, low, high).only(low < high)


def _halves_kept(searching: list[str], near: list[str]) -> np.ndarray:
    """Whether each near word begins with the first half of the word that found it."""
    return np.fromiter((b.startswith(a[: len(a) // 2]) for a, b in zip(searching, near)), bool, len(near))


def _search_blocks(words: DataFrame, backward: bool) -> DataFrame:
    """``word, near, near_n``: what one direction of the search finds."""
    key = F.right("word", F.lit(KEY_LETTERS)) if backward else F.left("word", F.lit(KEY_LETTERS))
    keyed = words.withColumn("key", key)
    # At most one row for each three letters of the alphabet.
    sizes = keyed.groupBy("key").agg(F.sum(F.length("word")).alias("letters"))
    total = sizes.agg(F.sum("letters")).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_LETTERS))
    parts = sizes.select("key", F.ceil(F.col("letters") / BLOCK_LETTERS).cast("int").alias("parts"))
    dealt = (
        keyed.join(F.broadcast(parts), "key")
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "word",
            "n",
            (F.col("part") == F.col("own")).alias("indexed"),
            F.pmod(F.xxhash64("key", "part"), F.lit(blocks)).alias("block"),
        )
    )

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        turn = slice(None, None, -1 if backward else 1)
        held = rows[rows["indexed"]]
        names, counts = held["word"].to_numpy(), held["n"].to_numpy()
        index = WordIndex([w[turn] for w in names])
        searching = rows["word"].unique()  # parts of one beginning may share a block
        out = []
        for at in range(0, len(searching), SEARCH_WORDS):
            asking = searching[at : at + SEARCH_WORDS]
            lengths = np.fromiter(map(len, asking), np.int64, len(asking))
            exact = lengths - lengths // 2 if backward else lengths // 2
            query, word = index.search([w[turn] for w in asking], exact)
            pair = pd.DataFrame({"word": asking[query], "near": names[word], "near_n": counts[word]})
            if backward:  # the forward search has the words whose first half is unchanged
                pair = pair[~_halves_kept(pair["word"], pair["near"])]
            out.append(pair)
        return pd.concat(out)

    return (
        dealt.repartition(blocks, "block")
        .groupBy("block")
        .applyInPandas(find, "word string, near string, near_n long")
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of ``words`` that is one edit apart.

    ``words`` holds distinct words of at least six letters with their counts ``n``.
    """
    return _search_blocks(words, backward=False).unionByName(_search_blocks(words, backward=True))


def _last_forms(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word, root``: where each chain of forms ends.

    A form is ``ratio`` times as frequent as its word, which bounds the length of chains,
    and every pass doubles the steps already taken.
    """
    chain = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    steps = math.floor(math.log(max(most, 1), ratio)) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = store(
            chain.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
            "spelling-roots",
        )
    return chain


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words``.

    A word's form is the most frequent word one edit away, the first in code-point order on
    a tie, if it is at least ``ratio`` (2 or more) times as frequent.  The root is reached by
    following forms to the last; a word without a form is its own root.  ``words`` is as
    for :func:`near_words`.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = store(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = store(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = _last_forms(judged.where(F.col("form").isNotNull()), most, ratio)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
