import math
import random
import re
from collections import Counter

import pytest

from lodestar.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, terms string, score long"  # columns named as the operator's own
ITEMS = "item_id long, text string, rank int"


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(docs, items, k=10):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            if not c or doc is None:
                continue
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def search(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    items = spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    found = rs.search(docs, items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "A1", "a1"]
    shares = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ,".join(rng.choices(words, shares, k=rng.randint(0, 40)))) for i in range(1500)]
    docs += [(2000 + i, "w1 w9 w30 w31") for i in range(40)]  # equal scores
    docs += [(3000, None), (3001, ""), (3002, "w5 " * 50_000), (None, "w40 w41 w42"), docs[7]]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(40)]
    return docs, items + [(90, None), (91, "unknown"), (92, "w1 w9 w30 w31 w31"), (93, ".;")]


def test_results_equal_scores_of_all_documents(spark, rows):
    docs, items = rows
    assert search(spark, docs, items) == expected(docs, items)
    assert search(spark, docs, items, k=1) == expected(docs, items, k=1)


def test_queries_in_several_blocks_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_CHARS", 300)
    docs, items = rows
    assert search(spark, docs[:200], items) == expected(docs[:200], items)


def test_empty_tables_give_no_results(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a")], []) == []
