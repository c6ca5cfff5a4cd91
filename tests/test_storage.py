from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daytally.storage import Location, Workspace, held, new_scratch_path


def make_stub_session(master, **settings):
    """Return a minimal SparkSession stub for resolving scratch paths."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/daytally-x-")
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_disk(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session(master), "x")


def test_local_mode_does_not_require_checkpoint_dir():
    assert new_scratch_path(make_stub_session("local[4]"), "x")


def test_workspace_discards_only_its_own_tables(spark):
    saved_df, metrics = Workspace(spark, "test").save_and_measure(
        spark.range(5), rows=F.count("*")
    )
    with pytest.raises(KeyError):
        Workspace(spark, "test").discard(saved_df)
    assert metrics == {"rows": saved_df.count()}


def test_temporary_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), held(
        spark.range(5), "test"
    ) as materialized_df:
        data_file = Location(spark, materialized_df.inputFiles()[0])
        assert data_file.exists()
        raise InterruptedError
    assert not data_file.exists()
