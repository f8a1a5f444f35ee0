from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgemart.sinks.scratch import (
    materialize,
    materialize_counting,
    create_scratch_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    df = materialize(spark.range(10))
    assert df.inputFiles() and all(str(tmp_path) in file for file in df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_materialize_counting_counts_rows_during_write(spark):
    df, even_count = materialize_counting(spark.range(10), F.col("id") % 2 == 0)
    assert (df.count(), even_count) == (10, 5)
    assert materialize_counting(df.limit(0))[1] == 0
