"""Readers for the input tables, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit

from wardstone.sources.schemas import SCHEMAS

LOW_SPLIT_THRESHOLD = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a file or directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the request log, optionally filtered by kind. Retries appear as exact duplicate rows."""
    requests = repartition_requests(read_table(spark, data_dir, "access_requests"))
    return requests.filter(col("kind").isin(*kinds)) if kinds else requests


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_id``, ``file_path``, ``modified_at`` and ``content``.

    Spark's scan skips empty files. They are added back with null ``modified_at`` and ``content``
    because validation must reject an empty file rather than silently ignore it.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    path_expr = "regexp_replace({}, '^file:/+', 'file:/') AS file_path"
    raw_paths_df = spark.createDataFrame(files_df.inputFiles(), "string")
    paths_df = raw_paths_df.selectExpr(path_expr.format("value"))
    text_df = files_df.selectExpr(
        path_expr.format("_metadata.file_path"),
        "convert_timezone('UTC', _metadata.file_modification_time) AS modified_at",
        "value AS content",
    )
    return paths_df.join(text_df, "file_path", "left").selectExpr(
        "xxhash64(file_path) AS file_id", "*"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as probe requests, without a Python worker.

    Columns omitted from a row are null.
    """
    rows_json = lit(json.dumps(list(rows)))
    structs = from_json(rows_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(structs))


def repartition_small_input(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A small scan may have too few splits, or empty splits with no row groups. Inputs with more
    partitions than cores are returned unchanged to avoid shuffling large tables.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, unique_key)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


def repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition the request log by ``request_id`` if it has very few input splits.

    This also avoids a later shuffle to deduplicate retries. With so few splits, skew is
    acceptable: even if one request accounts for a third of the log, no task gets much more data
    than it had before.
    """
    if requests.rdd.getNumPartitions() > LOW_SPLIT_THRESHOLD:
        return requests
    return requests.repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "request_id"
    )
