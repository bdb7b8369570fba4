"""Intermediate tables lie in the shared folder and can be deleted."""

import os

import pytest

from headroom import session


def test_work_tables_are_deleted_on_request(spark):
    kept = session.new_work_dir(spark, "result")
    session.written(spark.range(3), "numbers").write.parquet(kept)
    made = list(session._work_dirs)
    assert all(os.path.exists(path) for path in made[-1:])
    session.remove_work_tables(spark)
    assert not any(os.path.exists(path) for path in made) and spark.read.parquet(kept).count() == 3


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Cluster:
        class sparkContext:
            master = "spark://one:7077"

    monkeypatch.setattr(session, "checkpoint_root", lambda spark: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(Cluster())
