"""Byte-level BPE encoding and decoding by merge replay.

A text is split into pieces by the tokenizer's pattern, and a piece's tokens do
not depend on its neighbours.  Each task therefore gathers the distinct pieces
of its share of the corpus and replays the merges over all of them at once: an
inverted index leads from a merge's rank to the places where its token pair
stands, the lowest rank present is applied everywhere, and only the neighbours
of the merged places are looked at again.  Documents are then looked up piece by
piece.  Nothing is shuffled, and a lost task is simply run again.

Token ids are packed as little-endian unsigned 32-bit integers in a binary
column, the layout that token files use.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.tables import documents

#: Contractions, letters, digits, other symbols (each with one leading space) and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Characters of text whose pieces are replayed together.
REPLAY_CHARS = 400_000
#: Pieces remembered by a worker; beyond this it starts afresh, which costs time only.
REMEMBERED_PIECES = 200_000
#: Encoded texts that a worker hands back together.
PART_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file (base64 token, space, rank per line)."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


class MergeTable:
    """Every adjacent token pair that merges, with the rank of the token it makes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}
        self.end = max(ranks.values()) + 1  # stands between words and merges with nothing
        self.base = self.end + 1
        self.pairs: dict[int, int] = {}  # left token * base + right token: rank
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.base + right] = rank
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        #: Rank made by each pair of bytes, -1 for none; row and column 256 are a word's end.
        self.first = np.full((257, 257), -1)
        for a in range(256):
            for b in range(256):
                self.first[a, b] = ranks.get(bytes([a, b]), -1)

    def packed(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word; a word that is a token itself stays whole."""
        found = list(map(self.whole.get, words))
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self.replay([words[i] for i in rest])):
            found[i] = ids
        return found

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word, all merges applied in rank order."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths  # one end before, between and after words
        size = int(lengths.sum()) + len(words) + 1
        in_word = np.ones(size, dtype=bool)
        in_word[0] = in_word[starts + lengths] = False
        text = np.full(size, 256)
        text[in_word] = np.frombuffer(b"".join(words), np.uint8)

        ranks = self.first[text[:-1], text[1:]]
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        present, edges = np.unique(ranks[order], return_index=True)
        places = {
            rank: part.tolist() for rank, part in zip(present.tolist(), np.split(order, edges[1:]))
        }
        tokens = np.where(in_word, self.single[text % 256], self.end).tolist()
        made_at = [*ranks.tolist(), -1]  # rank of the merge that each place waits for
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = present.tolist()  # sorted, thus a heap
        find, base, first_places = self.pairs.get, self.base, starts.tolist()

        while waiting:
            rank = heapq.heappop(waiting)
            held = -1  # places before this one wait: their word has a lower rank to apply first
            for i in sorted(places.pop(rank)):
                if made_at[i] != rank:
                    continue  # an earlier merge has changed this place
                if i < held:
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(waiting, rank)
                    places[rank].append(i)
                    continue
                gone = after[i]
                k = after[i] = after[gone]
                before[k] = i
                tokens[i], made_at[gone], tokens[gone] = rank, -1, -1
                h = before[i]
                for left, made in (
                    (h, find(tokens[h] * base + rank, -1)),
                    (i, find(rank * base + tokens[k], -1)),
                ):
                    made_at[left] = made
                    if made >= 0:
                        if made in places:
                            places[made].append(left)
                        else:
                            places[made] = [left]
                            heapq.heappush(waiting, made)
                        if made <= rank:
                            word = bisect_right(first_places, i)
                            held = first_places[word] if word < len(first_places) else size

        flat = np.array(tokens)
        kept = (flat >= 0) & (flat != self.end)
        ids = flat[kept].astype("<u4").tobytes()
        edges = (np.append(0, np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))) * 4).tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]


class Encoder:
    """Encodes texts, remembering the tokens of the pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.table = MergeTable(ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.split(text) if text else [])
            chars += len(text) if text else 0
            if chars >= REPLAY_CHARS:
                yield from self._flush(waiting)
                waiting, chars = [], 0
        yield from self._flush(waiting)

    def _flush(self, documents: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        known = self.known
        new = list({piece for pieces in documents for piece in pieces if piece not in known})
        known.update(zip(new, self.table.packed([piece.encode() for piece in new])))
        for pieces in documents:
            yield b"".join([known[piece] for piece in pieces])


def _in_parts(ids: Iterator[bytes]) -> Iterator[pd.Series]:
    """The encoded texts in short columns, so that a worker never holds those of a whole batch."""
    while part := list(islice(ids, PART_ROWS)):
        yield pd.Series(part, dtype=object)


_encoders: dict[str, Encoder] = {}  # of this Python worker, by the call that asked for it


def _encoder(key: str, ranks: dict[bytes, int], pattern: str) -> Encoder:
    """This worker's encoder for the call named ``key``."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks, pattern)
    return _encoders[key]


def _decoded(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``ids``, the packed token ids of ``text``; no special tokens.

    A null or empty text has no tokens (an empty binary).  All rows and other
    columns stay; a column already called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = uuid.uuid4().hex

    @F.pandas_udf(T.BinaryType())
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(key, shared.value, pattern)
        for batch in batches:
            yield from _in_parts(encoder.encode(batch))

    return docs.withColumn(ids, encode_texts(F.col(text)))


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for.

    Null or empty ids decode to no bytes.  An id without a token is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({r: t for t, r in ranks.items()})

    @F.pandas_udf(T.BinaryType())
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for batch in batches:
            yield pd.Series([_decoded(ids, tokens) for ids in batch], dtype=object)

    return encoded.withColumn(decoded, decode_ids(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``tokens``, a struct of the packed ``ids`` of ``text`` and the bytes ``decoded`` from them.

    The same as :func:`encode` and then :func:`decode`, in one Python step instead of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = uuid.uuid4().hex

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(key, shared.value, pattern)
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            ids = list(encoder.encode(batch))
            yield pd.DataFrame({"ids": ids, "decoded": [_decoded(x, tokens) for x in ids]}, dtype=object)

    return docs.withColumn("tokens", code(F.col("text")))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report counts and digests of both.

    ``tokenizer_dir`` holds the rank file; by default it is the folder named by
    the environment variable ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(ranks_path(tokenizer_dir))
    docs = documents(spark, folder).select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, or in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
