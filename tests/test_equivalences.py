"""Results that must agree between different queries on the same tables."""

from pyspark.sql import functions as F

from lodestar.operators import distance
from lodestar.plans import points as q
from lodestar.plans import retail
from lodestar.sources.points import valid_points
from lodestar.sources.tables import points


def test_popularity_sums_to_the_pair_count(spark, sf001):
    total = retail.product_popularity(spark, sf001).agg(F.sum("popularity")).first()[0]
    assert total == retail.count_product_customer_pairs(spark, sf001).first()[0]


def test_objective_with_no_outliers_is_the_farthest_distance(spark, sf001):
    objective = {r.set_id: r.objective for r in q.kcenter_objective(spark, sf001, z=0).collect()}
    farthest = {r.set_id: r.distance for r in q.farthest_point(spark, sf001).collect()}
    assert objective == farthest
