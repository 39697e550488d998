"""Table storage for job outputs.

A stored table is a directory of numbered commits, each produced by one standard Spark write::

    decisions/commit-000001-replace/
    decisions/commit-000002-append/

The current snapshot is the latest completed ``replace`` plus the completed appends after it. An
interrupted write has no ``_SUCCESS`` marker and is ignored, so readers never see partial results
and a job can read the table it is replacing. This module never deletes or overwrites data.
Each table supports a single writer at a time.

Commit directories deliberately avoid Hive-style partition names, so that reading the table root
directly doesn't mix superseded and current rows. External readers should load the paths returned
by ``current()``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from wardstone.sources.tables import create_literal_df

T = TypeVar("T")

# Partition columns and keys of incremental tables, shared so that all callers read them correctly.
TABLE_LAYOUTS = {
    "decision_log": {"partition_by": ["decision_date"]},
    "outbox": {"partition_by": ["destination"]},
    "current_reviews": {"key": ["request_id"]},
    "service_replies": {"key": ["request_id"]},
    "evidence": {"key": ["evidence_id", "batch_no"]},
    "evidence_quarantine": {"key": ["log_id"]},
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, local mode falls back to a temporary directory and other modes raise.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardstone-"))
    return context.getCheckpointDir()


def generate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wardstone-{uuid.uuid4().hex}"


def get_role_table_name(name: str, role: str) -> str:
    """Return the table name for a role-specific view. Each role has its own directory."""
    return f"{name}/{quote(role or ' ', safe='').replace('.', '%2E')}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory so that it survives executor loss.

    This truncates the lineage and gives the planner accurate size statistics for join selection.
    """
    path = generate_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class StoredTable:
    """A table stored as a sequence of commits. If ``key`` is set, appends act as upserts."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self.commits())

    def commits(self) -> list[str]:
        """Return the directory names of all completed commits, oldest first."""
        markers = self._glob("commit?*/_SUCCESS")
        if any("/commit=" in marker for marker in markers):
            raise RuntimeError(
                f"Rename the folders commit=... in {self.path} to commit-... first."
            )
        return sorted(
            (marker.split("/")[-2] for marker in markers), key=_parse_commit_number
        )

    def next_number(self) -> int:
        """Return the next commit number. Numbers of incomplete commits are not reused."""
        return max(map(_parse_commit_number, self._glob("commit-*")), default=0) + 1

    def current(self) -> list[str]:
        """Return the paths of the completed commits in the current snapshot."""
        commits = self.commits()
        return [
            f"{self.path}/{name}"
            for name in commits[_find_last_replace_index(commits) :]
        ]

    def superseded(self) -> list[str]:
        """Return the paths of the completed commits superseded by a later ``replace``."""
        commits = self.commits()
        return [
            f"{self.path}/{name}"
            for name in commits[: _find_last_replace_index(commits)]
        ]

    def read(
        self, schema: StructType | str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows whose key appears in ``keys``.

        If a schema is provided, a table with no completed commits yields an empty DataFrame.
        """
        commit_paths = self.current()
        if not commit_paths and schema is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        # This option lets each commit directory be its own root for partition discovery.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        df = reader.load(commit_paths, self.file_format, schema)
        columns = schema.names if schema else df.columns
        needs_dedup = self.key and len(commit_paths) > 1
        if needs_dedup:
            commit_number = regexp_extract(
                "_metadata.file_path", r".*/commit-(\d+)-", 1
            )
            df = df.withColumn("_commit", commit_number.cast("int"))
        if keys is not None:
            df = df.join(keys.select(*self.key).distinct(), list(self.key), "left_semi")
        if needs_dedup:
            latest_record = max_by(struct(*columns), "_commit")
            df = (
                df.groupBy(*self.key)
                .agg(latest_record.alias("newest"))
                .select("newest.*")
            )
        return df.selectExpr(*(f"`{name}`" for name in columns))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored result."""
        self._write(df, "replace")
        return self.read(df.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically."""
        self._write(df, "append")

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows of ``df`` missing from the table, respecting duplicate counts."""
        self.append(df.exceptAll(self.read(df.schema)) if self.exists() else df)

    def create_if_missing(self, df: DataFrame) -> DataFrame:
        """Return the table contents, initializing the table from ``df`` if it doesn't exist."""
        return self.read(df.schema) if self.exists() else self.replace(df)

    def compact(self) -> DataFrame:
        """Rewrite the current snapshot as a single commit so that reads open fewer files."""
        return self.replace(self.read())

    def _write(self, df: DataFrame, operation: str) -> None:
        commit_path = f"{self.path}/commit-{self.next_number():06d}-{operation}"
        (
            df.write.format(self.file_format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(commit_path)
        )

    def _glob(self, pattern: str) -> list[str]:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        statuses = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(
            path
        )
        return [status.getPath().toString() for status in statuses or ()]


def _parse_commit_number(path: str) -> int:
    return int(path.rpartition("commit-")[2].partition("-")[0])


def _find_last_replace_index(commits: Sequence[str]) -> int:
    return max(
        (i for i, name in enumerate(commits) if name.endswith("replace")), default=0
    )


class TableStore:
    """A job's output tables, stored under ``output`` or, by default, a new scratch path."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.root = str(output).rstrip("/") if output else generate_scratch_path(spark)

    def table(self, name: str, **layout: object) -> StoredTable:
        """Return the named table. ``layout`` overrides the default ``StoredTable`` fields."""
        return StoredTable(
            self.spark, f"{self.root}/{name}", **TABLE_LAYOUTS.get(name, {}) | layout
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a Parquet table and return the stored result."""
        return self.table(name, partition_by=partition_by).replace(df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a JSON Lines table and return the stored result."""
        return self.table(name, file_format="json").replace(df)

    def report_superseded(self, *names: str) -> DataFrame:
        """Write a ``to_purge`` report of superseded commit paths, which still hold removed rows."""
        rows = (
            {"name": name, "path": p}
            for name in names
            for p in self.table(name).superseded()
        )
        return self.report(
            "to_purge", create_literal_df(self.spark, rows, "name string, path string")
        )

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace multiple Parquet tables concurrently and return the stored results."""
        writes = (lambda item=item: self.publish(*item) for item in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def report_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace multiple JSON Lines tables concurrently and return the stored results."""
        writes = (lambda item=item: self.report(*item) for item in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
