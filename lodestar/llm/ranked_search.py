"""Ranked lexical search: the documents that match each query best.

Documents are cut into parts, and each task ranks its part for every query, so that no
posting is shuffled.  A query's terms are taken rarest first.  A document gets an
accumulator when the first of its terms comes up.  Once the largest possible rest of a
score cannot reach the k-th best partial score, documents without an accumulator cannot
enter the result: no more are made, and the remaining terms only complete the scores
of those that exist.  Scores are exact, whatever was skipped.

A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased.
With N documents that have terms, L terms in all, df documents holding a term and n
terms in a document, a term of weight ``floor(1000 ln((2N+2) / (2df+1)))`` adds
``weight * (1000000000 tf div (1000 tf + 8 m))`` for tf occurrences, where m is
``25 + 75 n N div L``.  This is BM25 in whole numbers, with k1 = 0.8 and b = 0.75.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import benchmark, documents
from lodestar.operators.ordering import top_n_per_group
from lodestar.session import store

#: Queries are answered together until their texts have this many characters.
BLOCK_CHARS = 4_000_000
#: First-round groups of a query's candidates, before the final ranking.
FIRST_ROUND = 64

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in UTF-8; none for null."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


class Query(NamedTuple):
    """One query of a block: its id and its terms' numbers and repeats, rarest term first."""

    item_id: int
    terms: list[int]
    repeats: list[int]


class Postings:
    """The scored postings of some documents, by term."""

    def __init__(self, batch: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        lengths = batch["terms"].map(len).to_numpy()
        doc = np.repeat(np.arange(len(batch)), lengths)
        term = np.concatenate(batch["terms"].to_numpy())
        tf = np.concatenate(batch["counts"].to_numpy()).astype(np.int64)
        m = 25 + 75 * batch["n_terms"].to_numpy(np.int64) * n_docs // n_terms
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.score = (weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc])))[order]
        self.edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.edges))
        self.highest = np.zeros(len(weights), dtype=np.int64)
        self.highest[held] = np.maximum.reduceat(self.score, self.edges[held])
        self.size = len(batch)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.edges[term], self.edges[term + 1])
        return self.doc[part], self.score[part]

    def scores(self, query: Query, k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best k, with exact scores.

        ``to_beat`` is the k-th best score known from other documents, 0 if there is none.
        """
        rest = self.highest[query.terms] * query.repeats
        rest = np.append(np.cumsum(rest[::-1])[::-1], 0)  # most that the terms from here on can add
        partial = np.zeros(self.size, dtype=np.int64)
        done = 0
        for term, repeats in zip(query.terms, query.repeats):
            if rest[done] < to_beat:
                break
            docs, scores = self.of(term)
            partial[docs] += repeats * scores
            done += 1
            if self.size >= k and partial.max() > rest[done]:
                to_beat = max(to_beat, int(np.partition(partial, -k)[-k]))
        alive = np.flatnonzero(partial)
        partial = partial[alive]
        for at in range(done, len(query.terms)):
            hopeful = partial + rest[at] >= to_beat
            alive, partial = alive[hopeful], partial[hopeful]
            docs, scores = self.of(query.terms[at])
            if len(docs) and len(alive):
                place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                partial += np.where(docs[place] == alive, query.repeats[at] * scores[place], 0)
        return alive, partial


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``key, n_terms, terms, counts``: each document's length and its terms of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"], batch["text"]):
                found = terms(content)
                counts = Counter(map(number, found))
                counts.pop(None, None)
                rows.append((doc, len(found), list(counts), list(counts.values())))
            yield pd.DataFrame(rows, columns=["key", "n_terms", "terms", "counts"])

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(
        count, "key string, n_terms long, terms array<int>, counts array<int>"
    )


def query_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, Counter]]]:
    """The queries with their terms, in blocks of bounded size."""
    block, chars = [], 0
    for item_id, content in items.select(key, text).toLocalIterator():
        block.append((item_id, Counter(terms(content))))
        chars += len(content or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int, key: str, text: str) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, ts in block for t in ts))}
    counted = store(count_terms(docs, vocabulary, key, text), "search-terms")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    found = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    df = np.array([found.get(i, 0) for i in range(len(vocabulary))])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    queries = []
    for item_id, counts in block:
        rarest = sorted((df[vocabulary[t]], vocabulary[t], n) for t, n in counts.items())
        queries.append(Query(item_id, [t for _, t, _ in rarest], [n for _, _, n in rarest]))
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, weights = shared.value
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            postings = Postings(batch, weights, n_docs, n_terms)
            for i, query in enumerate(queries):
                ids, scores = best[i]
                rows, new = postings.scores(query, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, keys[rows]), np.append(scores, new)
                top = np.lexsort((ids, -scores))[:k]
                best[i] = ids[top], scores[top]
        for i, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"query": i, "item_id": queries[i].item_id, "doc_id": ids, "score": scores})

    ranked = (
        counted.where(F.col("key").isNotNull() & (F.size("terms") > 0))
        .withColumn("key", F.col("key").cast("long"))
        .mapInPandas(rank, "query int, item_id long, doc_id long, score long")
        .where("score > 0")
    )
    # Every task sends up to k candidates a query; two rounds keep them apart until they are few.
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ranked = ranked.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_ROUND)))
    first = top_n_per_group(ranked, ["query", "part"], order, k)
    return store(top_n_per_group(first, ["query"], order, k).drop("query", "part"), "search-results")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents for every query in ``items``.

    Both keys are whole numbers.  Equal scores are ranked by ascending key, and only scores
    above 0 count.  A null text has no terms.  Documents without a key count in the
    statistics but are not returned.  Rows that repeat a key are documents, or queries,
    of their own.
    """
    result = None
    for block in query_blocks(items, item_key, item_text):
        found = _search_block(docs, block, k, key, text)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each evaluation item best."""
    return search(documents(spark, folder), benchmark(spark, folder))
