"""Word statistics over documents.

Documents are rows with ``doc_id`` and ``text`` (and optionally
``collection``).  Tokens follow :func:`lodestar.functions.tokenize`.

Counting is an ``explode`` followed by a grouped count.  Spark's partial
aggregation sums each word inside every task before the shuffle, so a word
that makes up a large share of all tokens sends one row per task, not one
row per occurrence.  Long documents are exploded in a streaming fashion and
never have to fit anywhere as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import tokenize, word_length
from lodestar.operators.ordering import top_n, top_n_per_group
from lodestar.session import bounded_broadcast, store

#: A word in more than this share of all documents is common.
COMMON_SHARE = 0.001
#: Common words are broadcast while they are at most this many.
BROADCAST_WORDS = 1_000_000


def document_tokens(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``*keep, position, token``: one row per token, positions from 0."""
    return docs.select(
        *keep, F.posexplode(tokenize("text")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def words(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``*keep, word``: one row per token occurrence."""
    return docs.select(*keep, F.explode(tokenize("text")).alias("word"))


def count_documents(docs: DataFrame) -> DataFrame:
    """One row: ``n_docs``, empty and repeated texts included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def document_term_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: occurrences of each word within each document."""
    return words(docs, ("doc_id",)).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(docs: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each distinct word over the corpus."""
    return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(docs: DataFrame, buckets: int) -> DataFrame:
    """``word, n`` in two rounds: first per (bucket, word), then per word.

    The bucket is a hash of ``doc_id``, so a retried task puts every
    document in the same bucket again and the result never changes.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    salted = words(
        docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))), ("_bucket",)
    )
    partial = salted.groupBy("_bucket", "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def word_count_by_partition(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """``word, n`` summed first within each of ``partitions`` input parts, then across.

    The documents are spread over the parts by ``repartition`` (sorted
    before the round robin, so a retried task gets the same documents), each
    part's counts are one group per (part, word), and the parts' counts are
    added per word.  Without ``partitions`` the input's own are used.  The result
    equals :func:`word_count`.
    """
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be at least 1")
    spread = (docs.repartition(partitions) if partitions else docs).withColumn("_part", F.spark_partition_id())
    partial = words(spread, ("_part",)).groupBy("_part", "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: ``n_words``, the number of distinct words of a word count."""
    return counts.agg(F.count(F.lit(1)).alias("n_words"))


def average_word_length(counts: DataFrame) -> DataFrame:
    """One row: ``total_length, n_words, avg_length`` over distinct words.

    Lengths are in code points and summed as 64-bit integers; the mean is
    the floor of the quotient and null for an empty vocabulary.
    """
    agg = counts.agg(
        F.coalesce(F.sum(word_length("word")), F.lit(0)).cast("bigint").alias("total_length"),
        F.count(F.lit(1)).alias("n_words"),
    )
    return agg.select(
        "total_length",
        "n_words",
        F.when(F.col("n_words") > 0, F.expr("total_length div n_words")).cast("bigint").alias("avg_length"),
    )


def top_words(counts: DataFrame, h: int) -> DataFrame:
    """``rank, word, n``: the h most frequent words, ties by word (code points)."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_n(counts, order, h).select("rank", "word", "n")


def word_document_frequency(docs: DataFrame) -> DataFrame:
    """``word, n_docs``: the number of documents containing each word."""
    pairs = words(docs, ("doc_id",)).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))


def collection_word_counts(docs: DataFrame) -> DataFrame:
    """``collection, word, n``: word counts within each source collection."""
    return (
        words(docs, ("collection",))
        .groupBy("collection", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_statistics_by_collection(docs: DataFrame) -> DataFrame:
    """``collection, n_docs, n_words, total_length, avg_length`` per collection."""
    n_docs = docs.groupBy("collection").agg(F.count(F.lit(1)).alias("n_docs"))
    vocab = (
        collection_word_counts(docs)
        .groupBy("collection")
        .agg(
            F.count(F.lit(1)).alias("n_words"),
            F.sum(word_length("word")).cast("bigint").alias("total_length"),
        )
    )
    joined = n_docs.join(vocab, "collection", "left").select(
        "collection",
        "n_docs",
        F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.col("total_length"), F.lit(0)).cast("bigint").alias("total_length"),
    )
    return joined.withColumn(
        "avg_length",
        F.when(F.col("n_words") > 0, F.expr("total_length div n_words")).cast("bigint"),
    )


def top_words_by_collection(docs: DataFrame, h: int) -> DataFrame:
    """``collection, rank, word, n``: the h most frequent words of each collection."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_n_per_group(collection_word_counts(docs), ["collection"], order, h).select(
        "collection", "rank", "word", "n"
    )


def approx_vocabulary_size(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_words_estimate`` by HyperLogLog++ over all tokens, one pass."""
    return words(docs).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_words_estimate")
    )


def word_statistics(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: ``n_docs, n_tokens, n_words, total_length, avg_length``."""
    stats = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum(word_length("word")), F.lit(0)).cast("bigint").alias("total_length"),
    )
    return stats.select(
        count_documents(docs).scalar().alias("n_docs"),
        "n_tokens",
        "n_words",
        "total_length",
        F.when(F.col("n_words") > 0, F.expr("total_length div n_words")).cast("bigint").alias("avg_length"),
    )


def document_keywords(docs: DataFrame, h: int = 10) -> DataFrame:
    """``doc_id, rank, word, n, n_docs, score``: the words that set each document apart.

    The score is ``n ln(N / n_docs)`` rounded to six decimals, for a word that occurs n
    times in the document and in n_docs of all N documents.  Each document has its first
    ``h`` words by score, then by word; one without tokens has none.

    A common word has a row in very many documents.  Words in more than one document of a
    thousand are few, at most a thousand times the words of a mean document, so their
    frequencies are broadcast; only the rows of rarer words are shuffled by word.
    """
    counts = store(document_term_counts(docs), "term-counts")
    total = docs.count()
    frequencies = store(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")), "document-frequencies")
    is_common = F.col("n_docs") > total * COMMON_SHARE
    common, _ = bounded_broadcast(frequencies.where(is_common), BROADCAST_WORDS)
    found = counts.join(common, "word").unionByName(
        counts.join(common, "word", "left_anti").join(frequencies.where(~is_common), "word")
    )
    score = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("n_docs")), 6)
    order = [F.col("score").desc(), F.col("word").asc()]
    return top_n_per_group(found.withColumn("score", score), ["doc_id"], order, h).select(
        "doc_id", "rank", "word", "n", "n_docs", "score"
    )
