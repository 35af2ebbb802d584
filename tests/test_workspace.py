from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ringledger.workspace import materialize, new_temp_path, scratch, get_shared_root


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(checkpoint_dir in file for file in df.inputFiles())
    assert new_temp_path(spark, "test").startswith(checkpoint_dir)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_scratch_deletes_only_its_own_directory(spark):
    with scratch(spark) as outer:
        with scratch(spark) as inner:
            materialized = inner.keep(spark.range(4), top=F.max("id"))
            assert (materialized.count, materialized.figures) == (4, {"top": 3})
        assert not Path(inner.path).exists()
        assert Path(outer.path).exists()
