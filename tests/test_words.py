import math

import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import tokenize
from lodestar.operators import words
from lodestar.plans import words as q
from tests.helpers import check_against_sql

SQL_CHECKED = [
    (q.count_documents, q.COUNT_DOCUMENTS_SQL),
    (q.tokenize, q.TOKENIZE_SQL),
    (q.document_term_counts, q.DOCUMENT_TERM_COUNTS_SQL),
    (q.word_count, q.WORD_COUNT_SQL),
    (q.word_count_salted, q.WORD_COUNT_SALTED_SQL),
    (q.word_count_per_partition, q.WORD_COUNT_PER_PARTITION_SQL),
    (q.vocabulary_size, q.VOCABULARY_SIZE_SQL),
    (q.average_word_length, q.AVERAGE_WORD_LENGTH_SQL),
    (q.top_words, q.TOP_WORDS_SQL),
    (q.word_document_frequency, q.WORD_DOCUMENT_FREQUENCY_SQL),
    (q.word_statistics_by_collection, q.WORD_STATISTICS_BY_COLLECTION_SQL),
    (q.top_words_by_collection, q.TOP_WORDS_BY_COLLECTION_SQL),
    (q.word_statistics_job, q.WORD_STATISTICS_JOB_SQL),
    (q.document_keywords, q.DOCUMENT_KEYWORDS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, query, sql, scale):
    folder = f"{data_dir}/{scale}"
    check_against_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a b", ["a", "b"]),
        (" a  b  ", ["", "a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("a b c", ["a b", "c"]),
        ("x　 y\r", ["x　", "y\r"]),
        ("Word word, word", ["Word", "word,", "word"]),
    ],
)
def test_tokenize_follows_single_space_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "text string").select(tokenize("text").alias("t"))
    assert got.first().t == expected


def _docs(spark, texts, collection="c"):
    return spark.createDataFrame(
        [(i, collection, t) for i, t in enumerate(texts)], "doc_id bigint, collection string, text string"
    )


def test_average_uses_distinct_words_and_truncates(spark):
    stats = words.average_word_length(words.word_count(_docs(spark, ["a a a a bbbb"]))).first()
    assert (stats.total_length, stats.n_words, stats.avg_length) == (5, 2, 2)


def test_code_point_lengths_for_astral_characters(spark):
    stats = words.average_word_length(words.word_count(_docs(spark, ["\U0001F600\U0001D400 ab"]))).first()
    assert stats.total_length == 4


def test_empty_corpus_has_null_average(spark):
    stats = words.average_word_length(words.word_count(_docs(spark, ["   "]))).first()
    assert (stats.total_length, stats.n_words, stats.avg_length) == (0, 0, None)


def test_salted_count_is_independent_of_bucket_count(spark, sf001):
    plain = q.word_count(spark, sf001)
    for buckets in (1, 3, 8):
        salted = q.word_count_salted(spark, sf001, buckets)
        diff = plain.exceptAll(salted).count() + salted.exceptAll(plain).count()
        assert diff == 0


def test_per_partition_count_is_independent_of_partition_count(spark, sf001):
    plain = q.word_count(spark, sf001)
    for parts in (1, 5, 16):
        staged = q.word_count_per_partition(spark, sf001, parts)
        diff = plain.exceptAll(staged).count() + staged.exceptAll(plain).count()
        assert diff == 0


def test_approx_vocabulary_within_bound(spark, sf001):
    exact = q.vocabulary_size(spark, sf001).first().n_words
    est = q.approx_vocabulary_size(spark, sf001).first().n_words_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_term_counts_sum_to_token_counts(spark, sf001):
    per_doc = q.document_term_counts(spark, sf001).groupBy("doc_id").agg(F.sum("n").alias("n"))
    tokens = q.tokenize(spark, sf001).groupBy("doc_id").agg(F.count("*").alias("n"))
    assert per_doc.exceptAll(tokens).count() == 0


@pytest.mark.parametrize("common_share", [0.001, 0.4, 1.0])
def test_keywords_weigh_rare_words_and_break_ties_by_word(spark, common_share, monkeypatch):
    monkeypatch.setattr(words, "COMMON_SHARE", common_share)
    texts = ["the the owl", "the b a", "the a", "   ", "", "the owl owl owl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted(map(tuple, words.document_keywords(docs, 2).collect()))
    assert found == [
        (0, 1, "owl", 1, 2, round(math.log(3), 6)), (0, 2, "the", 2, 4, round(2 * math.log(1.5), 6)),
        (1, 1, "b", 1, 1, round(math.log(6), 6)), (1, 2, "a", 1, 2, round(math.log(3), 6)),
        (2, 1, "a", 1, 2, round(math.log(3), 6)), (2, 2, "the", 1, 4, round(math.log(1.5), 6)),
        (4, 1, "", 1, 1, round(math.log(6), 6)),
        (5, 1, "owl", 3, 2, round(3 * math.log(3), 6)), (5, 2, "the", 1, 4, round(math.log(1.5), 6)),
    ]
