import pytest

from lodestar.plans import points as q
from tests.helpers import check_against_sql

SQL_CHECKED = [
    (q.invalid_points, q.INVALID_POINTS_SQL),
    (q.count_points, q.COUNT_POINTS_SQL),
    (q.assign_buckets, q.ASSIGN_BUCKETS_SQL),
    (q.nearest_center, q.NEAREST_CENTER_SQL),
    (q.uncovered_points, q.UNCOVERED_POINTS_SQL),
    (q.center_weights, q.CENTER_WEIGHTS_SQL),
    (q.coverage_check, q.COVERAGE_CHECK_SQL),
    (q.label_outliers, q.LABEL_OUTLIERS_SQL),
    (q.pairwise_distances, q.PAIRWISE_DISTANCES_SQL),
    (q.initial_radius, q.INITIAL_RADIUS_SQL),
    (q.farthest_point, q.FARTHEST_POINT_SQL),
    (q.kcenter_objective, q.KCENTER_OBJECTIVE_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, query, sql, scale):
    folder = f"{data_dir}/{scale}"
    check_against_sql(query(spark, folder), folder, sql, tol=0.0)
