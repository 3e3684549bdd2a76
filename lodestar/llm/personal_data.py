"""Personal data: fixed patterns, and terms that give a person away.

Patterns find e-mail and IP addresses, payment cards and phone numbers; their
values are the protected entities.  A term such as a nickname can reveal an entity
without being one.  The corpus tells how strongly: of all contexts in which a term
occurs, the share in documents with the entity is compared with the entity's share
of all documents.  Terms above both disclosure thresholds are reported as ``term``
wherever they occur.  A context is a term with its two neighbours, so copies of a
document count once.

Everything is built-in column functions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import count_kind, documents, span_string
from lodestar.session import store

#: A term must share this many different contexts with an entity,
SUPPORT = 5
#: this share of all its contexts,
CERTAINTY = 0.5
#: and tell this many bits about the entity.
BITS = 5.0
TERM_PATTERN = r"\p{L}[\p{L}\p{N}'-]*"
#: Revealing terms that are looked for text by text at most; more are joined to the words of all texts.
LISTED_TERMS = 10_000
#: Terms that are broadcast at most; more are shuffled.
BROADCAST_TERMS = 100_000
TERM = "term"
BLOCK = 256  # matches whose lengths are summed together


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits' check sum is a multiple of ten."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, 1).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


class Pattern(NamedTuple):
    """A pattern whose matches are found leftmost and without overlap, then tested."""

    kind: str
    regex: str
    passes: Callable[[Column], Column] | None
    hint: str  # a cheap pattern that every text with a match has


# Runs are matched whole and only from their first character, or from where the last
# match ended (\G), so that long runs without a match are read once.
PATTERNS = (
    Pattern(
        "email",
        r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        "@",
    ),
    Pattern(
        "ip",
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)(?:\.|$)){4}"),
        r"[0-9]\.[0-9]",
    ),
    # Digits with at most one space or hyphen between them, 14 to 19 of them in all.
    Pattern(
        "card",
        r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        _passes_luhn,
        r"[0-9][\x20-]?[0-9]",
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(10, 15),
        r"\+[0-9]",
    ),
)
KINDS = tuple(p.kind for p in PATTERNS)


def _steps(text: Column, regex: Column, found: Column) -> Column:
    """Code points from the start of each match to that of the next, from 0 to the first."""
    gaps = F.slice(F.split(text, regex, -1), 1, F.size(found))
    before = F.concat(F.array(F.lit("")), F.slice(found, 1, F.size(found) - 1))
    return F.zip_with(before, gaps, lambda match, gap: F.length(match) + F.length(gap))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _sums(lengths: Column) -> Column:
    """Running sums, each including its own entry."""
    return F.transform(lengths, lambda _, i: _total(F.slice(lengths, 1, i + 1)))


def _blocks(steps: Column) -> Column:
    """``steps`` in arrays of ``BLOCK``, so that very many matches take no square time."""
    last = F.floor((F.size(steps) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(steps, b * BLOCK + 1, BLOCK))


def _starts(blocks: Column, ends: Column) -> Column:
    """Running sums over all blocks; ``ends`` are those at the end of each block."""
    return F.flatten(
        F.zip_with(
            blocks,
            ends,
            lambda block, end: F.transform(_sums(block), lambda x: x + end - _total(block)),
        )
    )


def _add_matches(rows: DataFrame, text: str, kind: str, regex: Column, hint: Column) -> DataFrame:
    """Add ``kind``, an array of (kind, start, end, value) of all matches of ``regex``.

    Only texts for which ``hint`` holds are searched.
    Each step is a column of its own, so that Spark computes it once.
    """
    found, steps, blocks, ends, starts = (
        f"_{kind}_{x}" for x in ("found", "steps", "blocks", "ends", "starts")
    )
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    rows = rows.withColumn(found, F.when(hint, matches))
    some = F.size(found) > 0
    rows = rows.withColumn(steps, F.when(some, _steps(F.col(text), regex, F.col(found))))
    rows = rows.withColumn(blocks, F.when(some, _blocks(F.col(steps))))
    rows = rows.withColumn(ends, _sums(F.transform(blocks, _total)))
    rows = rows.withColumn(starts, _starts(F.col(blocks), F.col(ends)))
    spans = F.zip_with(
        found,
        starts,
        lambda value, start: F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
        ),
    )
    none = F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")
    spans = F.filter(spans, lambda s: s["value"].isNotNull())
    return rows.withColumn(kind, F.when(some, spans).otherwise(none)).drop(found, steps, blocks, ends, starts)


def _in_order(spans: Column) -> Column:
    """Spans by start, then in the order of their kinds."""
    order = F.array(*(F.lit(k) for k in (*KINDS, TERM)))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with columns called _0, _1 and so on, which no working column is called."""
    return docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))


def _named(rows: DataFrame, names: list[str], new: str, value: Column) -> DataFrame:
    """The numbered columns of ``rows`` under their ``names`` again, and ``value`` as ``new``."""
    kept = [F.col(f"_{i}").alias(name) for i, name in enumerate(names) if name != new]
    return rows.select(*kept, value.alias(new))


def find_entities(docs: DataFrame, text: str = "text", entities: str = "entities") -> DataFrame:
    """Add ``entities``, an array of (kind, start, end, value) of the fixed patterns.

    Positions are in code points, end exclusive.  A null or empty text has none.
    Other columns stay, whatever their names; one called like ``entities`` is replaced.
    """
    rows, text = _numbered(docs), f"_{docs.columns.index(text)}"
    for p in PATTERNS:
        rows = _add_matches(rows, text, p.kind, F.lit(p.regex), F.col(text).rlike(p.hint))
        if p.passes:
            rows = rows.withColumn(p.kind, F.filter(p.kind, lambda s: p.passes(s["value"])))
    return _named(rows, docs.columns, entities, _in_order(F.concat(*KINDS)))


def _terms(rows: DataFrame) -> DataFrame:
    """``term`` and ``context`` for every term of ``rows``, with the other columns but text."""
    words = rows.withColumn("words", F.regexp_extract_all("text", F.lit(TERM_PATTERN), F.lit(0)))
    contexts = F.transform(
        "words",
        lambda w, i: F.struct(
            w.alias("term"), F.xxhash64(F.slice("words", F.greatest(i, F.lit(1)), 3)).alias("context")
        ),
    )
    others = [c for c in rows.columns if c != "text"]
    return words.select(*others, F.explode_outer(contexts).alias("t")).select(
        *others, "t.term", "t.context"
    )


def revealing_terms(
    docs: DataFrame,
    text: str = "text",
    support: int = SUPPORT,
    certainty: float = CERTAINTY,
    bits: float = BITS,
) -> DataFrame:
    """``term`` for each term that gives away an entity, compared as it is written."""
    rows = docs.select(F.col(text).alias("text")).withColumn("name", F.xxhash64("text"))
    found = store(find_entities(rows).select("name", "entities"), "entities")
    named = found.select("name", F.explode("entities.value").alias("entity")).distinct()
    # Entities of the same documents share their terms and are counted as one group.
    group = F.struct(
        F.count("*").alias("documents"),
        F.bit_xor("name").alias("names"),
        F.bit_xor(F.xxhash64("name")).alias("hashes"),
    )
    entities = store(named.groupBy("entity").agg(group.alias("group")), "entities")
    if entities.isEmpty():
        return entities.select(F.col("entity").alias("term"))
    # Contexts are many, so they carry a short number in place of their group.
    numbers = entities.select("group").distinct().withColumn("number", F.monotonically_increasing_id())
    numbers = store(numbers, "group-numbers")
    numbered = store(entities.join(numbers, "group").select("entity", "number"), "numbered-entities")
    groups = store(named.join(numbered, "entity").select("name", "number").distinct(), "groups")
    held = store(
        _terms(rows.join(groups.select("name").distinct(), "name", "left_semi"))
        .where("term is not null")
        .distinct(),
        "contexts",
    )
    together = (
        held.join(groups, "name")
        .groupBy("number", "term")
        .agg(F.count_distinct("context").alias("shared"))
        .where(F.col("shared") >= support)
        .join(numbers, "number")
        .select("group", "term", "shared")
    )
    share = F.col("shared") / F.col("contexts")
    gain = F.log2(share * found.count() / F.col("group.documents"))
    reveals = (share >= certainty) & (gain >= bits)
    # A term has at least the contexts of these documents; few terms need a count of all.
    least = held.groupBy("term").agg(F.count_distinct("context").alias("contexts"))
    possible = store(together.join(least, "term").where(reveals).drop("contexts"), "terms")
    everywhere = (
        _terms(rows.select("text"))
        .join(_small(possible.select("term").distinct()), "term")
        .groupBy("term")
        .agg(F.count_distinct("context").alias("contexts"))
    )
    revealing = possible.join(everywhere, "term").where(reveals)
    # Parts of an entity tell nothing new about it.
    other = (F.col("group") == F.col("of")) & ~F.contains(F.col("entity"), F.col("term"))
    revealing = revealing.join(entities.withColumnRenamed("group", "of"), other, "left_semi")
    return store(revealing.select("term").distinct(), "terms")


def _small(terms: DataFrame) -> DataFrame:
    """``terms``, to be broadcast if they are few enough."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _with_words(judged: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """Add ``_words``, the ``terms`` in ``text`` joined by ``|``, longer before shorter; null for none."""
    few = [row.term for row in terms.select("term").limit(LISTED_TERMS + 1).collect()]
    if len(few) <= LISTED_TERMS:
        words = F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0))
        held = F.array_distinct(F.filter(words, lambda word: word.isin(few)))
        return judged.withColumn("_words", F.when(F.size(held) > 0, _alternatives(held)))
    texts = judged.select(F.col(text).alias("text"), F.xxhash64(text).alias("_name"))
    listed = _terms(texts).join(_small(terms), "term").groupBy("_name")
    listed = listed.agg(_alternatives(F.collect_set("term")).alias("_words"))
    return judged.withColumn("_name", F.xxhash64(text)).join(listed, "_name", "left")


def _alternatives(terms: Column) -> Column:
    return F.concat_ws("|", F.sort_array(terms, asc=False))


def find_personal_data(
    docs: DataFrame, terms: DataFrame, text: str = "text", spans: str = "personal_data"
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end), to every row.

    Kinds are those of the fixed patterns and ``term`` for the given ``terms``.
    Positions are in code points, end exclusive, sorted by start.  Null and empty
    texts have none.  Other columns stay; one called like ``spans`` is replaced.
    """
    names = docs.columns
    docs, text = _numbered(docs), f"_{names.index(text)}"
    judged = find_entities(docs, text, "_entities")
    found = F.col("_entities")
    if not terms.isEmpty():
        # One pattern per text, of the revealing terms that stand in it.
        judged = _with_words(judged, text, terms)
        regex = F.concat(F.lit(r"(?<![\p{L}\p{N}'-])(?:"), "_words", F.lit(r")(?![\p{L}\p{N}'-])"))
        judged = _add_matches(judged, text, TERM, regex, F.col("_words").isNotNull())
        found = _in_order(F.concat(found, TERM))
    plain = F.transform(found, lambda s: s.dropFields("value"))
    return _named(judged, names, spans, plain)


def sanitize(found: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """Replace every span of ``text`` with its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the first gives the kind and all are removed.
    """
    ends = F.transform(
        spans, lambda s, i: F.array_max(F.concat(F.array(F.lit(0)), F.slice(F.col(spans)["end"], 1, i)))
    )
    pieces = F.zip_with(
        spans,
        ends,
        lambda s, end: F.when(
            s["start"] >= end,
            F.concat(
                F.substring(text, end + 1, s["start"] - end), F.lit("["), F.upper(s["kind"]), F.lit("]")
            ),
        ).otherwise(""),
    )
    last = F.array_max(F.col(spans)["end"])
    tail = F.substring(text, last + 1, F.length(text))
    return found.withColumn(
        text, F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), tail)).otherwise(F.col(text))
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_personal_data(docs, revealing_terms(docs))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_string(F.filter(spans, lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        span_string(spans).alias("spans"),
    )
