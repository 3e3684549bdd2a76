import random

import numpy as np
import pytest

from lodestar.llm import spelling

WORDS = "word string, n long, near string"  # a column named as one of the operator's own


def one_edit(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[at:], b[at:]
    return rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:]


def expected(counts, ratio):
    rows = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit(word, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        if form is not None and counts[form] < ratio * n:
            form = None
        rows[word] = [word, n, len(near), form, counts.get(form)]
    for row in rows.values():
        row.append(row[0])
        while rows[row[5]][3]:
            row[5] = rows[row[5]][3]
    return sorted(map(tuple, rows.values()))


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(2)
    words = {"".join(rng.choices("abñ", k=rng.randint(6, 9))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 3001, "zzzzzz"}
    return {w: rng.choice([5, 6, 30, 31, 160, 900, 5000]) for w in sorted(words)}


@pytest.mark.parametrize("letters", [120_000, 700])
def test_variants_equal_comparing_all_words(spark, counts, letters, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)  # 700: many blocks, hot beginnings are split
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], WORDS)
    found = spelling.group_variants(words, ratio=5)
    assert found.select("word", "n", "n_near", "form", "form_n", "root").count() == len(counts)
    rows = [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()]
    assert sorted(rows) == expected(counts, 5)


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], WORDS)).collect() == []


def test_words_are_whole_runs_with_only_ascii_lower_cased(spark):
    texts = ["Straße straße STRAßE", "École école", "short abcdef1abcdefg", None, "", "abcdef " * 30_000]
    texts += ["École"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    found = {r.word: r.n for r in spelling.count_words(docs, least_count=1).collect()}
    assert found == {"straße": 3, "abcdef": 30_001, "abcdefg": 1}


def test_suffixes_are_sorted():
    text = np.array([0, 2, 1, 1, 0, 1, 1, 0, 1, 1, 1, 0], dtype=np.uint32)
    found = spelling.suffix_order(text).tolist()
    assert found == sorted(range(len(text)), key=lambda i: text[i:].tolist())
