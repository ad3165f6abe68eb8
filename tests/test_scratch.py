from pathlib import Path
from urllib.parse import urlparse

import pytest

from tillflow.scratch import (
    materialize,
    rolling_table,
    new_scratch_path,
    temporary_tables,
)


def test_materialize_writes_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_delete_only_their_own_files(spark):
    retained_df = materialize(spark.range(3))
    with temporary_tables(spark) as materialize_temp:
        files = [
            Path(urlparse(file).path)
            for file in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark)


def test_rolling_table_deletes_previous_iteration_files(spark):
    checkpoint = rolling_table(spark)
    first_df = checkpoint(spark.range(3))
    files = first_df.inputFiles()
    assert checkpoint(first_df.filter("id > 0")).count() == 2
    assert not any(Path(urlparse(file).path).exists() for file in files)
