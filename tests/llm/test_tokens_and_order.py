import hashlib
import os
import random

import numpy as np
import tiktoken

from lodestar.llm import byte_bpe, training_order

# Invented strings: mixed scripts, repeats, spaces and symbols.
PARTS = ["a", "b", "the", "tion", " ", "  ", "\n", "é", "ß", "12", "'s", "!", "日本", "😀", "aaaa", "\x00"]
SCHEMA = "doc_id long, text string, ids string"


def texts(n=400):
    rng = random.Random(1)
    return [None, "", "a" * 20_000] + [
        "".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(n)
    ]


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path(os.environ["TOKENIZER_DIR"]))
    peer = tiktoken.Encoding(
        "peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = texts()
    docs = spark.createDataFrame([(i, x, "old") for i, x in enumerate(rows)], SCHEMA)
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == peer.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_digests_are_those_of_tiktokens_ids(spark, tmp_path):
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    peer = tiktoken.Encoding(
        "peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = texts(100)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = byte_bpe.token_digests(spark, f"{tmp_path}/full").collect()
    assert len(found) == len(rows)
    for row in found:
        ids = np.array(peer.encode_ordinary(rows[row.doc_id] or ""), "<u4")
        text = (rows[row.doc_id] or "").encode()
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
    assert byte_bpe.token_digests(spark, f"{tmp_path}/none").collect() == []


def test_merges_of_lower_rank_come_first_within_a_word():
    # "ab" joins at rank 257 and makes room for "abab" at rank 256.
    ranks = {bytes([b]): b for b in range(256)} | {b"abab": 256, b"ab": 257}
    peer = tiktoken.Encoding("peer", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    words = ["ababab", "abababab", "aababb", "ab", "abab" * 5 + "a"]
    for word, ids in zip(words, byte_bpe.Encoder(ranks, r"\w+").encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == peer.encode_ordinary(word)


def test_encoded_texts_are_handed_back_before_the_batch_ends():
    read = []
    parts = byte_bpe._in_parts(read.append(i) or b"%d" % i for i in range(1201))
    assert len(next(parts)) == len(read) == 500
    assert [len(part) for part in parts] == [500, 201]


def test_permutation_gives_every_slot_once():
    for count in (1, 2, 3, 5, 64, 65, 1000):
        slots = training_order.permute(np.arange(count), count, key=3)
        assert sorted(slots) == list(range(count))
    assert list(training_order.permute(np.arange(1000), 1000, 3)) != list(
        training_order.permute(np.arange(1000), 1000, 4)
    )


def test_shards_hold_all_sequences_and_can_be_read_from_any_slot(spark):
    rows = [(i, (x or "").encode() if x is not None else None) for i, x in enumerate(texts(60))]
    rows += [rows[5], (None, b"no key")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary")
    sequences = training_order.cut_sequences(encoded, 16)
    expected = sorted(
        x[i : i + 16].ljust(16, b"\0") for _, x in rows if x for i in range(0, len(x), 16)
    )
    count = len(expected)
    shards = training_order.write_order(sequences, count, seed=9, per_shard=50).cache()
    found = training_order.read_from(shards, 0, 16).collect()
    assert sorted(bytes(r.data) for r in found) == expected
    assert sorted(r.slot for r in found) == list(range(count))
    rest = training_order.read_from(shards, 77, 16).collect()
    assert {(r.slot, bytes(r.data)) for r in rest} == {
        (r.slot, bytes(r.data)) for r in found if r.slot >= 77
    }


def test_short_ids_are_moved_in_half_the_bytes_and_give_the_same_shards(spark):
    rng = random.Random(2)
    rows = [(i, np.array(rng.choices([0, 1, 40_000, 65_534], k=i), "<u4").tobytes()) for i in range(40)]
    encoded = spark.createDataFrame([*rows, rows[7], (None, rows[9][1]), (50, None)], "doc_id long, ids binary")
    padding = np.array([65_535], "<u4").tobytes()
    found = []
    for short, size in ((False, 32), (True, 16)):
        sequences = training_order.cut_sequences(encoded, 32, padding, short=short).cache()
        assert {len(r.data) for r in sequences.collect()} == {size}
        shards = training_order.write_order(sequences, sequences.count(), seed=3, per_shard=9, short=short)
        found.append(sorted((r.shard, r.first_slot, r["keys"], bytes(r.data)) for r in shards.collect()))
    assert found[0] == found[1]


def test_training_order_holds_the_token_ids_of_every_document(spark, tmp_path):
    rows = texts(40)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    shards = training_order.shuffled_tokens(spark, str(tmp_path), stride=64, per_shard=50)
    found = [np.frombuffer(r.data, "<u4").tolist() for r in training_order.read_from(shards, 0, 64).collect()]
    unused = max(ranks.values()) + 1
    expected = []
    for ids in byte_bpe.Encoder(ranks).encode(rows):
        ids = np.frombuffer(ids, "<u4").tolist()
        expected += [(ids[i : i + 16] + [unused] * 16)[:16] for i in range(0, len(ids), 16)]
    assert sorted(found) == sorted(expected)
