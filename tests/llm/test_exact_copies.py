import hashlib
import re

import numpy as np

from lodestar.llm import exact_copies as ec
from tests.helpers import check_against_sql

SCHEMA = "doc_id long, text string, digest string"  # a column named as one of the operator's own
SPACES = ["a b", "a  b", "a\t\nb", " a b", "a b ", "a b", "", None, " ", "\n\n", "x" * 200_000]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    ids = {}
    for key, text, *_ in rows:
        ids.setdefault(plain(text), []).append(key)
    found = []
    for key, text, *_ in rows:
        same = ids[plain(text)]
        keep = min((k for k in same if k is not None), default=None)
        found.append((key, keep, len(same), key == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    return sorted(found, key=str)


def report(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return sorted(map(tuple, ec.exact_copy_report(spark, str(tmp_path)).collect()), key=str)


def test_report_equals_grouping_by_text(spark, tmp_path):
    rows = [(i, SPACES[i % len(SPACES)], "other") for i in range(100)]
    rows += [(1000 + i, "hot", None) for i in range(300)] + [(2000 + i, f"own {i}", None) for i in range(50)]
    rows += [rows[3], (None, "a b", None), (None, "no key", None), (None, "no key", None)]
    assert report(spark, tmp_path, rows) == expected(rows)


def test_report_of_no_documents_is_empty(spark, tmp_path):
    assert report(spark, tmp_path, []) == []


def test_report_equals_sql(spark, sf001):
    check_against_sql(ec.exact_copy_report(spark, sf001), sf001, ec.EXACT_COPY_REPORT_SQL)


def test_history_keeps_its_winner_and_new_texts_get_their_own(spark):
    old = spark.createDataFrame([(50, "seen"), (60, "seen"), (70, "once")], "doc_id long, text string")
    new = spark.createDataFrame([(1, "seen"), (2, "new"), (3, "new ")], "doc_id long, text string")
    index = ec.build_index(ec.text_digests(old))
    found = {r.key: r.keep_id for r in ec.mark_copies(ec.text_digests(new), index).collect()}
    assert found == {1: 50, 2: 2, 3: 3}


def test_hash_gives_every_digest_its_own_slot_and_covers_all_slots():
    for n in (0, 1, 2, 3000):
        digests = np.random.default_rng(n).integers(0, 2**63, (n, 4), dtype=np.uint64)
        digests[: n // 2, :3] = 7  # digests that differ in their last word only
        sizes, bits = ec.build_hash(digests)
        assert sorted(ec.find_slots(digests, sizes, bits)) == list(range(n))
