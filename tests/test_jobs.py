import os

import pytest

from lodestar import session
from lodestar.plans import  words
from lodestar.sources.tables import corpus_lines


def working_files(spark):
    root = f"{session.checkpoint_root(spark)}/lodestar"
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files}


def test_tables_of_a_failed_job_are_deleted(spark, data_dir):
    before = working_files(spark)
    with pytest.raises(RuntimeError, match="stop"), session.working_tables(spark, "failing"):
        docs = session.store(corpus_lines(spark, f"{data_dir}/sf0.001"), "docs")
        assert session.materialize(docs.limit(3)).count() == 3
        assert len(working_files(spark)) > len(before)
        raise RuntimeError("stop")
    assert working_files(spark) == before
    session.store(spark.range(1), "outside")
    assert working_files(spark) > before
