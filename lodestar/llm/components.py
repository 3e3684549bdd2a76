"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns a and b, any direction).

    ``component`` is the smallest node of the component.  In every round each node
    takes the smallest label among its neighbours and itself, and the graph shrinks
    to those labels, so the number of rounds grows with the logarithm of a
    component's diameter.  Labels are combined inside each task before the shuffle,
    so a node with very many links is no burden for one task.
    """
    edges = store(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select("b", "a")
        )
        smallest = store(
            both.groupBy("node")
            .agg(F.min("near").alias("near"))
            .select("node", F.least("node", "near").alias("label")),
            "labels",
        )
        moved = smallest.select(F.col("node").alias("component"), F.col("label").alias("next"))
        labels = (
            smallest.select("node", F.col("label").alias("component"))
            if labels is None
            else labels.join(moved, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
        )
        a, b = (
            smallest.select(F.col("node").alias(x), F.col("label").alias(f"{x}_label"))
            for x in ("a", "b")
        )
        edges = store(
            edges.join(a, "a")
            .join(b, "b")
            .where("a_label <> b_label")
            .select(
                F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b")
            )
            .distinct(),
            "links",
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return store(labels, "components")
