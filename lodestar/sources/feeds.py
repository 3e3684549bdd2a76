"""Raw comma-separated feeds: parse, validate and quarantine.

Both feeds arrive as rows ``file_name, line_no, value`` (one row per text
line of a landing file).  Parsing is pure column expressions, so it runs in
whole-stage generated code on every executor with no shuffle; the accepted
and rejected frames are two filters of one projected frame, and a job that
needs both persists the classified lines once.

Validation rules are applied in a fixed order and a rejected line carries
the first rule it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_FIELDS = (
    "invoice_no",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

# Signed decimal integer, ASCII digits only, no spaces.  ``\z`` is the very end;
# ``$`` would let a carriage return follow.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Signed decimal number with optional fraction and exponent (no nan/inf words).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The only accepted invoice time layout.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_carriage_return(value: Column) -> Column:
    """Remove one trailing carriage return (``\\z`` anchors at the very end)."""
    return F.regexp_replace(value, r"\r\z", "")


def _is_int(field: Column, type_name: str) -> Column:
    return field.rlike(INTEGER_PATTERN) & field.try_cast(type_name).isNotNull()


def _utc_time(field: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant, whatever the session zone."""
    return F.try_to_timestamp(F.concat(field, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def classify_invoice_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and the first rule it breaks.

    Output columns: ``file_name, line_no, value``, the eight typed invoice
    fields (null when the line is rejected) and ``reason`` (null when the
    line is accepted).  Rules in order: ``blank``, ``field_count`` (other
    than 8 comma-separated fields; quotes have no meaning), ``bad_number``
    (quantity not a 32-bit integer, price not a decimal number, customer
    neither empty nor a 64-bit integer) and ``bad_time``.
    """
    line = strip_carriage_return(F.col("value"))
    fields = F.split(line, ",", -1)
    f = [fields.getItem(i) for i in range(8)]
    quantity_ok = _is_int(f[3], "int")
    price_ok = f[5].rlike(DECIMAL_PATTERN) & f[5].try_cast("double").isNotNull()
    customer_ok = (f[6] == F.lit("")) | _is_int(f[6], "bigint")
    ts = _utc_time(f[4])
    time_ok = f[4].rlike(TIME_PATTERN) & ts.isNotNull()
    reason = (
        F.when(line == F.lit(""), F.lit("blank"))
        .when(F.size(fields) != 8, F.lit("field_count"))
        .when(~(quantity_ok & price_ok & customer_ok), F.lit("bad_number"))
        .when(~time_ok, F.lit("bad_time"))
    )
    ok = reason.isNull()
    return feed.select(
        "file_name",
        "line_no",
        "value",
        F.when(ok, f[0]).alias("invoice_no"),
        F.when(ok, f[1]).alias("product_id"),
        F.when(ok, F.nullif(f[2], F.lit(""))).alias("description"),
        F.when(ok, f[3].try_cast("int")).alias("quantity"),
        F.when(ok, ts).alias("invoice_ts"),
        F.when(ok, f[5].try_cast("double")).alias("unit_price"),
        F.when(ok & (f[6] != F.lit("")), f[6].try_cast("bigint")).alias("customer_id"),
        F.when(ok, F.nullif(f[7], F.lit(""))).alias("country"),
        reason.alias("reason"),
    )


def accepted_invoice_lines(classified: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the typed invoice fields of accepted lines."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *INVOICE_FIELDS
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, value, reason`` of rejected lines, value unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason"
    )


def classify_point_lines(feed: DataFrame, dim: int = 2) -> DataFrame:
    """Every point line with its coordinates and the first rule it breaks.

    A line is split at every comma with empty fields kept, and spaces around
    each field are removed.  Rules in order: ``blank`` (empty or only
    spaces), ``field_count`` (other than ``dim`` fields) and ``bad_number``
    (a field is not a finite decimal number; ``nan``, ``inf``, empty fields,
    words and decimal commas fail).  Output: ``file_name, line_no, value,
    coords`` (null when rejected) and ``reason`` (null when accepted).
    """
    if dim < 1:
        raise ValueError("dim must be at least 1")
    line = strip_carriage_return(F.col("value"))
    fields = F.transform(F.split(line, ",", -1), lambda x: F.trim(x))
    numbers = F.transform(fields, lambda x: x.try_cast("double"))
    numeric = F.forall(fields, lambda x: x.rlike(DECIMAL_PATTERN))
    finite = F.forall(numbers, lambda x: F.abs(x) < F.lit(float("inf")))
    reason = (
        F.when(F.trim(line) == F.lit(""), F.lit("blank"))
        .when(F.size(fields) != dim, F.lit("field_count"))
        .when(~(numeric & finite), F.lit("bad_number"))
    )
    return feed.select(
        "file_name",
        "line_no",
        "value",
        F.when(reason.isNull(), numbers).alias("coords"),
        reason.alias("reason"),
    )


def accepted_points(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, coords`` of accepted point lines."""
    return classified.where(F.col("reason").isNull()).select("file_name", "line_no", "coords")


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest job wrote its tables."""

    accepted_path: str
    quarantine_path: str


def write_ingest(classified: DataFrame, accepted: DataFrame, accepted_path: str,
                 quarantine_path: str) -> IngestResult:
    """Write accepted rows and quarantined lines as two Parquet tables.

    The classified lines are persisted once so that the two writes do not
    parse the feed twice.
    """
    classified.persist()
    try:
        accepted.write.mode("overwrite").parquet(accepted_path)
        rejected_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return IngestResult(accepted_path, quarantine_path)
