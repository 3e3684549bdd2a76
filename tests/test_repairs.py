"""Cases where storage layout, time zones, sizes or repeats must not change a result."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators import retail
from lodestar.plans import merge
from lodestar.sources import feeds
from lodestar.sources.tables import invoice_lines
from lodestar.sources.text import read_text_lines


def test_rerun_days_leave_the_stored_popularity_alone(spark, data_dir, tmp_path):
    lines = invoice_lines(spark, f"{data_dir}/sf0.001")
    store = str(tmp_path / "store")
    merge.merge_arrivals(spark, lines, store, days_per_merge=200)
    before = sorted(merge.current_popularity(spark, store).collect())
    days = merge.arrival_days(lines)
    for day in (days[0], days[len(days) // 2], days[-1]):
        merge.merge_days(spark, lines, store, [day])
        assert sorted(merge.current_popularity(spark, store).collect()) == before


def test_lines_survive_a_change_of_split_size(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(20_000)))
    found = read_text_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert found.agg(F.count("*"), F.max("line_no")).first() == (20_000, 20_000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_numbers_take_no_carriage_return(spark):
    rows = spark.createDataFrame([("4\r",), ("4",), ("4\n",)], "x string")
    for pattern in (feeds.INTEGER_PATTERN, feeds.DECIMAL_PATTERN):
        assert [r.x for r in rows.where(F.col("x").rlike(pattern)).collect()] == ["4"]


def test_rare_products_are_counted_within_the_bound(spark):
    lines = spark.range(300_000).select(
        (F.col("id") % 20_000).cast("string").alias("product_id"),
        (F.col("id") * 7919).alias("customer_id"),
        F.lit(1).alias("quantity"),
        F.lit("X").alias("country"),
    )
    found = retail.approx_product_popularity(lines)
    assert found.where(F.abs(F.col("popularity_estimate") - 15) > 0.75).count() == 0
