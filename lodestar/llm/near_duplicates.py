"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle serves for all 128 positions of a signature: its top
bits choose a bin, and each bin keeps its smallest hash.  An empty bin copies a
filled one, chosen by a fixed random order of its own, so that equal positions
still occur as often as the sets are similar.  Bands of four positions name
buckets.  In each bucket only the edges between one centre and the other members
are candidates, so their number grows with the members and not with the pairs.
The centre is the member that shares most buckets with others, as the original
of a group of edited copies does.  Candidates are confirmed on the full shingle
sets.

Stars can miss a link between two texts that are both unlike their centres.  The
last pass finds these: among the texts whose buckets still hold several groups, two
similar ones must have one of their rarest shingles in common.

Documents with the same shingle set are one node from the start, so copies cost
nothing beyond the first pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.shingles import chunks, mix, shingle_hashes
from lodestar.llm.tables import documents
from lodestar.session import store

BINS, ROWS = 128, 4
#: Sets whose sizes differ by less than this factor can share a size class.
SIZE_STEP = 1.04
_EMPTY = np.uint64(2**64 - 1)
#: For every bin, the order in which it looks for a filled one, itself first.
_DONORS = np.array(
    [[j, *(np.random.default_rng(j).permutation(np.delete(np.arange(BINS), j)))] for j in range(BINS)]
)


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima for each text; rows of texts without shingles are void."""
    counts = np.diff(ends, prepend=0)
    scrambled = mix(hashes)
    bins = (scrambled >> np.uint64(57)).astype(np.int64)
    found = np.full(len(ends) * BINS, _EMPTY)
    np.minimum.at(found, np.repeat(np.arange(len(ends)), counts) * BINS + bins, scrambled)
    found = found.reshape(-1, BINS)
    open_rows = np.flatnonzero((counts > 0) & (found == _EMPTY).any(axis=1))
    source = found[open_rows]
    filled = source.copy()
    for step in range(1, BINS):
        empty = filled == _EMPTY
        if not empty.any():
            break
        filled = np.where(empty, source[:, _DONORS[:, step]], filled)
    found[open_rows] = filled
    return found


def buckets(found: np.ndarray) -> np.ndarray:
    """A 64-bit bucket name for each band of each signature."""
    bands = mix(found).reshape(len(found), BINS // ROWS, ROWS)
    weights = np.arange(3, 3 + 2 * ROWS, 2, dtype=np.uint64)
    return mix((bands * weights).sum(axis=2) + np.arange(BINS // ROWS, dtype=np.uint64)).view(np.int64)


def shingle_sets(texts: pd.Series, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of texts, their distinct shingle hashes and where each text's end."""
    for chunk in chunks(texts):
        hashes, ends = shingle_hashes(chunk, width)
        sets = [np.unique(part) for part in np.split(hashes, ends[:-1])]
        yield np.concatenate(sets), np.cumsum([len(s) for s in sets])


def _set_names(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets have equal names."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))))
    starts = np.append(0, ends[:-1])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64)).view(np.int64)


def summarize(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``key, name, n_shingles, set_name, buckets`` of every row; ``name`` is the text's hash."""

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for hashes, ends in shingle_sets(batch["text"], width):
                yield pd.DataFrame(
                    {
                        "key": batch["key"].iloc[at : at + len(ends)].to_numpy(),
                        "name": batch["name"].iloc[at : at + len(ends)].to_numpy(),
                        "n_shingles": np.diff(ends, prepend=0),
                        "set_name": _set_names(hashes, ends),
                        "buckets": list(buckets(signatures(hashes, ends))),
                    }
                )
                at += len(ends)

    kind = docs.schema[key].dataType.simpleString()
    name = F.xxhash64(text).alias("name")
    return docs.select(F.col(key).alias("key"), name, F.col(text).alias("text")).mapInPandas(
        summary, f"key {kind}, name long, n_shingles long, set_name long, buckets array<long>"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``set_name, shingles`` of the sets in ``wanted`` (set_name, key: a row that has it)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, ends in shingle_sets(batch["text"], width):
                yield pd.DataFrame(
                    {
                        "set_name": _set_names(hashes, ends),
                        "shingles": np.split(hashes.view(np.int64), ends[:-1]),
                    }
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        wanted.select("key").distinct(), "key", "left_semi"
    )
    found = rows.select("text").mapInPandas(sets, "set_name long, shingles array<long>")
    # A repeated key can bring in rows with other sets.
    return found.join(wanted.select("set_name"), "set_name", "left_semi").dropDuplicates(["set_name"])


def _star_edges(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Candidate pairs (a, b): one centre per bucket with the members of other components.

    The first turn takes the best connected member as centre.  Later turns take,
    by a hash, a member that is not yet in the best connected member's component.
    Pairs whose sizes alone rule out the similarity are left out.
    """
    member = F.struct("set_name", "n", "component")
    centres = members.groupBy("bucket").agg(
        F.max_by(member, F.struct("weight", "set_name")).alias("centre")
    )
    if turn:
        others = members.join(centres, "bucket").where("component <> centre.component")
        draw = F.xxhash64("set_name", "bucket", F.lit(turn))
        centres = others.groupBy("bucket").agg(F.max_by(member, draw).alias("centre"))
    sizes = (F.col("n"), F.col("centre.n"))
    return (
        members.join(centres, "bucket")
        .where("component <> centre.component")
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .select(
            F.least("set_name", "centre.set_name").alias("a"),
            F.greatest("set_name", "centre.set_name").alias("b"),
        )
        .distinct()
    )


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges whose full shingle sets are similar enough."""
    a = sets.select(F.col("set_name").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("set_name").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        edges.join(a, "a")
        .join(b, "b")
        .select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("both"))
        .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def _size_class(n: Column) -> Column:
    """A number for sets of about the same size, which grows with the size."""
    return F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")


def _rare_edges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that no star has ruled out.

    In any order of all shingles, the first one that two similar sets share has enough
    of both sets after it to make up the similarity, so it stands early in each, and
    even earlier in the smaller.  The order starts with shingles that only one
    component has, which link nothing, and goes on from rare to frequent.  A passage
    that very many texts quote is then looked up only by texts that have little else.

    How much of a set is left from a shingle on bounds the size of the sets that it can be
    similar to.  Texts are joined on the shingle and on both sizes, so a shingle of very many
    texts pairs only those that it can link.
    """
    spread = F.min("component") < F.max("component")
    mixed = members.groupBy("bucket").agg(spread.alias("mixed")).where("mixed").select("bucket")
    open_nodes = members.join(mixed, "bucket", "left_semi").select("set_name", "component").distinct()
    shingled = open_nodes.join(sets, "set_name").select(
        "set_name", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    common = (
        shingled.groupBy("shingle")
        .agg(F.count("*").alias("texts"), spread.alias("mixed"))
        .where("mixed")
        .select("shingle", "texts")
    )
    ordered = (
        shingled.join(common, "shingle")
        .groupBy("set_name", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    )
    left = (F.size("common") - F.col("at")).alias("left")  # shingles from here to the set's end
    heads = store(
        ordered.select("*", F.posexplode("common").alias("at", "one"))
        .select("set_name", "component", "n", left, "one.shingle")
        .where(100 * F.col("left") >= percent * F.col("n")),
        "rare-shingles",
    )
    # Two texts can be similar if (100 + percent) * left >= percent * (n + the other's n) for both.
    most = F.floor((100 + percent) * F.col("left") / percent) - F.col("n")
    larger = (F.col("n"), F.least(most, F.floor(100 * F.col("n") / percent)))
    smaller = (F.ceil(percent * F.col("n") / 100), F.least(most, F.col("n")))

    def side(x: str, y: str, sizes: tuple[Column, Column]) -> DataFrame:
        """Rows of side ``x`` for each size class on side ``y`` that holds some of ``sizes``."""
        classes = F.explode(F.sequence(*map(_size_class, sizes))).alias(f"{y}_class")
        names = (F.col(c).alias(f"{x}_{c}") for c in ("component", "set_name", "n", "left"))
        return heads.where(sizes[0] <= sizes[1]).select(
            "shingle", _size_class(F.col("n")).alias(f"{x}_class"), classes, *names
        )

    # Components are paired before their members, so a large one is never paired with itself.
    a, b = side("a", "b", larger), side("b", "a", smaller)
    keys = ["shingle", "a_class", "b_class"]
    return (
        a.select(*keys, "a_component").distinct()
        .join(b.select(*keys, "b_component").distinct(), keys)
        .where("a_component <> b_component")
        .join(a, [*keys, "a_component"])
        .join(b, [*keys, "b_component"])
        .where((F.col("a_n") <= F.col("b_n")) & (100 * F.col("a_n") >= percent * F.col("b_n")))
        .where((100 + percent) * F.least("a_left", "b_left") >= percent * (F.col("a_n") + F.col("b_n")))
        .select(
            F.least("a_set_name", "b_set_name").alias("a"),
            F.greatest("a_set_name", "b_set_name").alias("b"),
        )
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Rows whose sets of ``width``-word shingles have at least ``percent`` % of
    their union in common are linked, and ``component_id`` is the smallest key
    that can be reached over links.  Rows without words are linked with nothing.
    Rows with a null key are linked with nothing and have a null component.
    Repeated keys are separate rows, each judged by its own text.

    Turns of star-shaped candidate edges follow each other until one adds no more than
    1 % to the links.  One pass over the rarest shingles then finds all that are left.
    """
    rows = _grouped(docs, width, percent, key, text)
    return rows.select("key", "n_shingles", F.col("least.key").alias("component_id"))


def _grouped(docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """``row, key, n_shingles, least`` of every row.

    ``row`` is its key and its text's hash, and ``least`` the smallest ``row`` of its group.
    """
    rows = store(summarize(docs, width, key, text), "signatures")
    nodes = (
        rows.where("n_shingles > 0 and key is not null")
        .groupBy("set_name")
        .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    )
    placed = nodes.select("set_name", "n", "key", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    stored = store(placed.join(shared, "bucket"), "buckets")
    weights = stored.groupBy("set_name").agg(F.sum("members").alias("weight"))
    members = stored.join(weights, "set_name").select("bucket", "set_name", "n", "weight")
    sets = store(_full_sets(docs, stored.select("set_name", "key").distinct(), width, key, text), "sets")

    def labelled(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return members.withColumn("component", F.col("set_name"))
        return members.join(groups.withColumnRenamed("node", "set_name"), "set_name", "left").withColumn(
            "component", F.coalesce("component", "set_name")
        )

    links, groups, turn, total = None, None, 0, 0
    while True:
        found = store(_confirmed(_star_edges(labelled(groups), percent, turn), sets, percent), "links")
        n_found = found.count()
        if n_found:
            links = found if links is None else links.union(found)
            groups = connected_components(links)
        turn, total = turn + 1, total + n_found
        if 100 * n_found <= total:
            break
    rest = store(_confirmed(_rare_edges(labelled(groups), sets, percent), sets, percent), "links")
    if not rest.isEmpty():
        groups = connected_components(rest if links is None else links.union(rest))

    row = F.struct("key", "name")
    own = rows.where("n_shingles > 0 and key is not null").groupBy("set_name").agg(F.min(row).alias("least"))
    if groups is not None:
        own = own.join(groups.withColumnRenamed("node", "set_name"), "set_name", "left").select(
            "set_name", "least", F.coalesce("component", "set_name").alias("component")
        )
        least = own.groupBy("component").agg(F.min("least").alias("least"))
        own = own.select("set_name", "component").join(least, "component").select("set_name", "least")
    worded = rows.where("n_shingles > 0 and key is not null").join(own, "set_name", "left")
    return worded.select(row.alias("row"), "key", "n_shingles", "least").union(
        rows.where("n_shingles = 0 or key is null").select(row, "key", "n_shingles", row)
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest key.

    Columns stay as they are.  Rows with a null key all stay.  Rows that repeat a key
    are judged by their own texts; of those that repeat the text too, one stays.
    """
    gone = _grouped(docs, 5, 80, key, text).where("key is not null and row <> least")
    name = "_name"
    while name in docs.columns:
        name += "_"
    gone = gone.select(F.col("key").alias(key), F.col("row.name").alias(name)).distinct()
    kept = docs.withColumn(name, F.xxhash64(text)).join(gone, [key, name], "left_anti")
    return (
        kept.where(F.col(key).isNotNull())
        .dropDuplicates([key, name])
        .unionByName(kept.where(F.col(key).isNull()))
        .select(docs.columns)
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group and verdict of every document, by shingles of four words."""
    groups = near_duplicate_groups(documents(spark, folder), width=4)
    return groups.select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
