"""Credentials in text: fixed patterns, and formats learned from what they find.

Fixed patterns find assignments (``token = "..."``), access key ids and long
hexadecimal strings.  Their values are labelled credentials.  For each kind a
probabilistic automaton is inferred from a bounded sample of them: the values
form a prefix tree, and states whose outgoing and ending frequencies agree
within Hoeffding's bound are merged.  One more automaton is inferred from
code-like strings that no pattern matched.  Every code-like string of every
document is then scored; one that a credential format explains as well as its
own examples, and better than the ordinary strings' automaton does, is reported
as ``format``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import count_kind, documents, span_string

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings long enough to be a credential, to be scored if they hold a digit.
CODE_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
KINDS = ("assign", "access", "hex")
FORMAT, ORDINARY = "format", "ordinary"

#: Labelled values of each kind that the automata are inferred from, at most.
EXAMPLES = 400
#: Longer values are not used as examples; they are still scored.
EXAMPLE_CHARS = 200
#: Shortfall per symbol, in nats, that is allowed to strings of other lengths than the examples'.
TOLERANCE = 0.25
SPANS = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[tuple[Span, str]]:
    """Matches of the fixed patterns with their values, by start, then kind."""
    found = [
        (Span("assign", *m.span()), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8
    ]
    found += [(Span("access", *m.span()), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(Span("hex", *m.span()), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0].start, KINDS.index(x[0].kind)))


def unmatched(text: str, found: Sequence[tuple[Span, str]]) -> Iterator[re.Match]:
    """Code-like strings that overlap none of the spans in ``found``."""
    spans = [span for span, _ in found]
    for m in CODE_LIKE.finditer(text):
        if DIGIT.search(m[0]) and all(m.end() <= s.start or s.end <= m.start() for s in spans):
            yield m


class Automaton:
    """A deterministic automaton whose moves and ends carry counts."""

    SMOOTHING = 0.02
    SYMBOLS = 68  # characters of credentials, and the end

    def __init__(self, words: Sequence[str], confidence: float = 0.05):
        """Infer the automaton from ``words``; ``confidence`` is the merge test's error level."""
        self.visits, self.ends = [0], [0]
        self.moves: list[dict[str, list[int]]] = [{}]  # symbol: [state, times taken]
        for word in words:
            state = 0
            self.visits[0] += 1
            for symbol in word:
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.visits), 0]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                move = self.moves[state][symbol]
                move[1] += 1
                state = move[0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge(math.sqrt(0.5 * math.log(2 / confidence)))

    def _merge(self, width: float) -> None:
        settled = [0]
        fringe = [(0, symbol) for symbol in sorted(self.moves[0])]
        for origin, symbol in fringe:  # grows while it is walked
            state = self.moves[origin][symbol][0]
            if state in settled:
                continue
            like = next((s for s in settled if self._compatible(s, state, width)), None)
            if like is None:
                settled.append(state)
                fringe += [(state, x) for x in sorted(self.moves[state])]
                continue
            self.moves[origin][symbol][0] = like
            known = {s: set(self.moves[s]) for s in settled}
            self._fold(like, state)
            fringe += [(s, x) for s in settled for x in sorted(set(self.moves[s]) - known[s])]

    def _compatible(self, a: int, b: int, width: float) -> bool:
        """Whether state ``a`` and the tree below ``b`` behave alike."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            most = width * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            mine, other = self.moves[a], self.moves[b]
            for symbol in mine.keys() | other.keys():
                x, y = mine.get(symbol, (0, 0)), other.get(symbol, (0, 0))
                if abs(x[1] / n - y[1] / m) > most:
                    return False
                if x[1] and y[1]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the counts of the tree below ``b`` to state ``a`` and what follows it."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (state, taken) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += taken
                    pairs.append((self.moves[a][symbol][0], state))
                else:
                    self.moves[a][symbol] = [state, taken]

    def score(self, word: str) -> float:
        """Mean log-likelihood of the word's symbols and its end."""
        state, total, least = 0, 0.0, self.SMOOTHING
        for symbol in word:
            move = self.moves[state].get(symbol)
            total += math.log(
                ((move[1] if move else 0) + least) / (self.visits[state] + least * self.SYMBOLS)
            )
            state = move[0] if move else 0
        end = (self.ends[state] + least) / (self.visits[state] + least * self.SYMBOLS)
        return (total + math.log(end)) / (len(word) + 1)


class Formats:
    """Credential formats, each with the least score that counts as a match."""

    def __init__(self, examples: dict[str, Sequence[str]]):
        """``examples``: values by kind; those of kind ``ordinary`` are no credentials.

        A fifth of each kind's values is held out to set its least score, which
        lies ``TOLERANCE`` below what 95 % of them reach.  Kinds with fewer than ten values are not learned.
        """
        self.ordinary = Automaton(examples.get(ORDINARY) or ["0"])
        self.known: list[tuple[Automaton, float]] = []
        for kind in sorted(set(examples) - {ORDINARY}):
            values = examples[kind]
            if len(values) >= 10:
                learned = Automaton([v for i, v in enumerate(values) if i % 5])
                held_out = sorted(map(learned.score, values[::5]))
                self.known.append((learned, held_out[len(held_out) // 20] - TOLERANCE))

    def match(self, word: str) -> bool:
        scores = [s for a, least in self.known if (s := a.score(word)) >= least]
        return bool(scores) and max(scores) > self.ordinary.score(word)


def learn_formats(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> Formats:
    """Infer credential formats from up to ``examples`` distinct values of each kind.

    All documents are searched, and the sample is drawn by a hash of the values,
    so it does not depend on how the rows are stored.
    """

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for x in filter(None, batch["text"]):
                found = base_spans(x)
                rows.update((span.kind, value) for span, value in found)
                rows.update((ORDINARY, m[0]) for m in unmatched(x, found))
            yield pd.DataFrame(
                [r for r in rows if len(r[1]) <= EXAMPLE_CHARS], columns=["kind", "value"]
            )

    found = docs.select(F.col(text).alias("text")).mapInPandas(values, "kind string, value string")
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = (
        found.distinct().withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= examples)
    )
    by_kind: dict[str, list[str]] = {}
    for kind, value, _ in sorted(sample.collect(), key=lambda row: (row["kind"], row["rank"])):
        by_kind.setdefault(kind, []).append(value)
    return Formats(by_kind)


def all_spans(text: str, formats: Formats) -> list[Span]:
    """Spans of the fixed patterns and of learned formats, by start, then kind."""
    found = base_spans(text)
    spans = [span for span, _ in found]
    spans += [Span(FORMAT, *m.span()) for m in unmatched(text, found) if formats.match(m[0])]
    order = (*KINDS, FORMAT)
    return sorted(spans, key=lambda s: (s.start, order.index(s.kind)))


def find_secrets(
    docs: DataFrame, formats: Formats, text: str = "text", secrets: str = "secrets"
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    A null or empty text has none.  All rows and other columns stay; a column
    already called like ``secrets`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[s._asdict() for s in all_spans(x, formats)] if x else [] for x in texts], dtype=object
        )

    return docs.withColumn(secrets, find(F.col(text)))


def redact_secrets(
    docs: DataFrame, formats: Formats, text: str = "text", mark: str = "[SECRET]"
) -> DataFrame:
    """Put ``mark`` in place of every secret in ``text``; overlapping spans become one mark.

    Texts without a secret, null texts and all other columns stay as they are.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(x: str | None) -> str | None:
            parts, end = [], 0
            for span in all_spans(x, formats) if x else ():
                if span.start >= end:
                    parts += [x[end : span.start], mark]
                end = max(end, span.end)
            return "".join(parts) + x[end:] if parts else x

        return pd.Series([clean(x) for x in texts], dtype=object)

    return docs.withColumn(text, redact(F.col(text)))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs)).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != FORMAT)
    return found.select(
        "doc_id",
        *(count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_string(base), 256).alias("base_sha256"),
        span_string(F.col("secrets")).alias("spans"),
    )
