"""Quality rules run as a short-circuit cascade.

Every rule looks at one measure of a document and may reject it.  Since a
document goes as soon as one rule rejects it, the order of the rules decides how
much work is done but not which documents stay.  The cost and the rejections of
each rule are measured on a sample, and the rules run in order of rejections per
second.  Measures are computed when a rule first asks for them and then kept, so
rules share their work.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.tables import documents

SYMBOLS = b"#*$%&|<>"
#: Rows on which the rules' costs and rejections are measured.
SAMPLE_ROWS = 500


class Measures:
    """Measures of one text.  Words are runs of anything but space and ``\\t`` to ``\\r``."""

    def __init__(self, text: str | None):
        self.text = (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(1 for line in self.text.split(b"\n") if line.strip())

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen = Counter(windows)
        repeated, end = 0, 0  # words before ``end`` are counted
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
        return repeated


class Rule(NamedTuple):
    """A named test that is true for documents to reject."""

    name: str
    rejects: Callable[[Measures], bool]


#: The least a document must have, whatever else is asked of it.
BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: Signs of markup, tables, boilerplate and run-together text.
JUNK_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("duplicate_lines", lambda m: m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * m.n_lines),
)
RULES = BASE_RULES + JUNK_RULES


class RuleCost(NamedTuple):
    name: str
    seconds: float
    rejected: int


def measure_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", rows: int = SAMPLE_ROWS
) -> list[RuleCost]:
    """Seconds and rejections of every rule on up to ``rows`` rows of ``docs``.

    Each rule is timed with no measure at hand, on a Spark executor.
    """
    rules = tuple(rules)

    def timed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(bool(rule.rejects(Measures(x))) for x in batch["text"])
                yield pd.DataFrame([(rule.name, time.perf_counter() - began, rejected)])

    sample = docs.select(F.col(text).alias("text")).limit(rows)
    found = (
        sample.mapInPandas(timed, "name string, seconds double, rejected long")
        .groupBy("name")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    return [RuleCost(*row) for row in found]


def cascade_order(rules: Sequence[Rule], costs: Sequence[RuleCost]) -> tuple[Rule, ...]:
    """The rules by falling rejections per second; unmeasured rules keep their place at the end."""
    gain = {c.name: c.rejected / max(c.seconds, 1e-9) for c in costs}
    return tuple(sorted(rules, key=lambda rule: -gain.get(rule.name, -1.0)))


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    verdict: str = "quality",
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the struct ``verdict`` with ``rejected_by`` and the asked ``measures``.

    ``rejected_by`` names the first rule in cascade order that rejects the
    document, and is null for documents that stay.  A null text counts as empty.
    All rows and other columns stay; a column named like ``verdict`` is replaced.
    """
    ordered = cascade_order(rules, measure_rules(docs, rules, text, sample_rows))
    measures = tuple(measures)
    kind = T.StructType(
        [T.StructField("rejected_by", T.StringType())]
        + [T.StructField(name, T.LongType()) for name in measures]
    )

    @F.pandas_udf(kind)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x in batch:
                m = Measures(x)
                rejected_by = next((rule.name for rule in ordered if rule.rejects(m)), None)
                rows.append((rejected_by, *(getattr(m, name) for name in measures)))
            yield pd.DataFrame(rows, columns=["rejected_by", *measures])

    return docs.withColumn(verdict, judged(F.col(text)))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    mark = "_quality"
    while mark in docs.columns:
        mark += "_"
    return judge(docs, rules, verdict=mark).where(F.col(mark)["rejected_by"].isNull()).drop(mark)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    q = F.col("quality")
    judged = judge(docs, measures=names).select(
        "doc_id", *(q[name].alias(name) for name in names), q["rejected_by"].alias("rejected_by")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *names,
        failed.alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )
