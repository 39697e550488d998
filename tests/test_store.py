"""Tests for the output store: commits are atomic and data is never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from wardstone.sources.store import TableStore, get_checkpoint_dir, stage


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_supersedes_older_commits_without_deleting_them(spark, output):
    table = TableStore(spark, output).table("numbers")
    assert not table.exists() and ids(table.read("id bigint")) == []
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 0, 1]
    assert ids(table.replace(table.read().filter("id = 1"))) == [1]
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [1, 5]
    assert [Path(path).is_dir() for path in table.superseded()] == [True, True]


def test_direct_parquet_read_excludes_superseded_rows(spark, output):
    table = TableStore(spark, output).table("numbers")
    table.replace(spark.range(3))
    table.replace(spark.range(1))
    assert ids(spark.read.parquet(*table.current())) == [0]
    assert ids(spark.read.schema("id bigint").parquet(table.path)) == []
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)


def test_read_ignores_incomplete_writes(spark, output):
    table = TableStore(spark, output).table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(4).filter("assert_true(id < 3) IS NULL"))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(
        f"{table.path}/commit-000007-append"
    )
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1]


def test_read_returns_latest_row_per_key_before_and_after_compaction(spark, output):
    table = TableStore(spark, output).table("latest", key=["key"])
    table.append(spark.sql("VALUES ('a', 9), ('b', 2), (NULL, 3) AS t(key, id)"))
    table.append(spark.sql("VALUES ('a', 1), (NULL, 4) AS t(key, id)"))
    assert ids(table.read()) == [1, 2, 4]
    assert ids(table.read(keys=spark.sql("SELECT 'a' AS key"))) == [1]
    assert ids(table.compact()) == [1, 2, 4]
    assert len(table.superseded()) == 2


def test_legacy_commit_directory_name_raises(spark, output):
    spark.range(1).write.parquet(f"{output}/numbers/commit=000001-append")
    with pytest.raises(RuntimeError, match="Rename"):
        TableStore(spark, output).table("numbers").exists()


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, output).table("nothing").read()


def test_default_store_and_staging_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert TableStore(spark).root.startswith(checkpoint_dir)
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
