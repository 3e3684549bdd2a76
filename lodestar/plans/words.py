"""Word statistics queries over the ``corpus_lines`` table.

Each row of the table is one document.  The ``*_SQL`` constants state the
same results in plain SQL; ``TOKENS_SQL`` is the shared tokenizer, written
with ``rtrim(text, ' ')`` so that only U+0020 is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import words
from lodestar.session import scratch_path
from lodestar.sources.tables import corpus_lines
from lodestar.sources.text import read_text_lines

TOKENS_SQL = """
WITH split_docs AS (
  SELECT doc_id, collection,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM corpus_lines),
tokens AS (
  SELECT doc_id, collection, unnest(toks) AS word,
         CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position
  FROM split_docs)
"""


def count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents (text lines), empty and repeated ones included."""
    return words.count_documents(corpus_lines(spark, folder))


COUNT_DOCUMENTS_SQL = "SELECT count(*) AS n_docs FROM corpus_lines"


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every document with its position from 0."""
    return words.document_tokens(corpus_lines(spark, folder))


TOKENIZE_SQL = TOKENS_SQL + "SELECT doc_id, position, word AS token FROM tokens"


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return words.document_term_counts(corpus_lines(spark, folder))


DOCUMENT_TERM_COUNTS_SQL = TOKENS_SQL + (
    "SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY doc_id, word"
)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over the whole corpus."""
    return words.word_count(corpus_lines(spark, folder))


WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS n FROM tokens GROUP BY word"


def word_count_salted(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    """The corpus word count computed in two rounds over hashed document buckets."""
    return words.word_count_salted(corpus_lines(spark, folder), buckets)


WORD_COUNT_SALTED_SQL = WORD_COUNT_SQL


def word_count_per_partition(
    spark: SparkSession, folder: str, partitions: int | None = None
) -> DataFrame:
    """The corpus word count summed within each of K input partitions, then across them."""
    return words.word_count_by_partition(corpus_lines(spark, folder), partitions)


WORD_COUNT_PER_PARTITION_SQL = WORD_COUNT_SQL


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct words in the corpus."""
    return words.vocabulary_size(words.word_count(corpus_lines(spark, folder)))


VOCABULARY_SIZE_SQL = TOKENS_SQL + "SELECT count(DISTINCT word) AS n_words FROM tokens"


def average_word_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean code-point length of the distinct words, by integer division."""
    return words.average_word_length(words.word_count(corpus_lines(spark, folder)))


AVERAGE_WORD_LENGTH_SQL = TOKENS_SQL + """
SELECT total_length, n_words,
       CASE WHEN n_words > 0 THEN total_length // n_words END AS avg_length
FROM (SELECT CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS total_length,
             count(*) AS n_words
      FROM (SELECT DISTINCT word FROM tokens))
"""


def top_words(spark: SparkSession, folder: str, h: int = 20) -> DataFrame:
    """The h most frequent words, ties broken by the word in code-point order."""
    return words.top_words(words.word_count(corpus_lines(spark, folder)), h)


TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 20
"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents in which each word occurs."""
    return words.word_document_frequency(corpus_lines(spark, folder))


WORD_DOCUMENT_FREQUENCY_SQL = TOKENS_SQL + (
    "SELECT word, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word"
)


def word_statistics_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, vocabulary size and mean distinct-word length per collection."""
    return words.word_statistics_by_collection(corpus_lines(spark, folder))


WORD_STATISTICS_BY_COLLECTION_SQL = TOKENS_SQL + """
, vocab AS (
  SELECT collection, count(*) AS n_words,
         CAST(sum(length(word)) AS BIGINT) AS total_length
  FROM (SELECT DISTINCT collection, word FROM tokens) GROUP BY collection),
docs AS (SELECT collection, count(*) AS n_docs FROM corpus_lines GROUP BY collection)
SELECT d.collection, d.n_docs,
       coalesce(v.n_words, 0) AS n_words,
       CAST(coalesce(v.total_length, 0) AS BIGINT) AS total_length,
       CASE WHEN coalesce(v.n_words, 0) > 0 THEN v.total_length // v.n_words END AS avg_length
FROM docs d LEFT JOIN vocab v USING (collection)
"""


def top_words_by_collection(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h most frequent words within each source collection."""
    return words.top_words_by_collection(corpus_lines(spark, folder), h)


TOP_WORDS_BY_COLLECTION_SQL = TOKENS_SQL + """
SELECT collection, rank, word, n FROM (
  SELECT collection, word, n,
         CAST(row_number() OVER (PARTITION BY collection ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT collection, word, count(*) AS n FROM tokens GROUP BY collection, word))
WHERE rank <= 10
"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words, one pass with small memory."""
    return words.approx_vocabulary_size(corpus_lines(spark, folder))


def run_word_statistics(
    docs: DataFrame, partitions: int | None = None, output: str | None = None
) -> DataFrame:
    """The whole word statistics job over documents ``doc_id, text``.

    Spreads the documents (blank ones included) over ``partitions`` tasks
    when given, writes the corpus word count ``(word, n)`` as a Parquet table
    at ``output`` and returns one row of ``n_docs, n_tokens, n_words,
    total_length, avg_length``.  The summary is computed from the written
    table, so the tokens are counted only once.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    spread = docs.repartition(partitions) if partitions else docs
    target = output or scratch_path(spark, "word-count")
    words.word_count(spread).write.mode("overwrite").parquet(target)
    counts = spark.read.parquet(target)
    return words.word_statistics(docs, counts)


def word_statistics_job(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """The word statistics job over the ``corpus_lines`` table of ``folder``."""
    return run_word_statistics(corpus_lines(spark, folder), partitions, output)


def word_statistics_from_files(
    spark: SparkSession, path: str, partitions: int | None = None, output: str | None = None
) -> DataFrame:
    """The word statistics job over text files, one document per line.

    A document's id is ``<file>:<line number>``.
    """
    lines = read_text_lines(spark, path, root=path)
    docs = lines.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("doc_id"),
        F.col("value").alias("text"),
    )
    return run_word_statistics(docs, partitions, output)


WORD_STATISTICS_JOB_SQL = TOKENS_SQL + """
SELECT (SELECT count(*) FROM corpus_lines) AS n_docs,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens,
       count(*) AS n_words,
       CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS total_length,
       CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(length(word)), 0) AS BIGINT) // count(*) END
         AS avg_length
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
"""


def document_keywords(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h most characteristic words of each document."""
    return words.document_keywords(corpus_lines(spark, folder), h)


DOCUMENT_KEYWORDS_SQL = TOKENS_SQL + """,
counts AS (SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY doc_id, word),
scored AS (
  SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS n_docs FROM counts),
ranked AS (
  SELECT *, round(n * ln((SELECT count(*) FROM corpus_lines) / n_docs), 6) AS score FROM scored)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, n_docs, score
FROM ranked QUALIFY rank <= 10
"""
