"""Helpers for reading, keying and materializing the DataFrames used by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from wardstone.operators.joins import lookup
from wardstone.sources.store import stage

# Document key, also used to sort the corpus. Exact duplicate rows share the same key.
KEY = ["doc_order", "doc_hash"]

SMALL_FILE_BYTES = 32 << 20

_LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it has only a few small files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    max_file_size = (
        docs.select("_metadata.file_size").agg(F.max("file_size")).first()[0] or 0
    )
    return (
        docs.repartition(parallelism, "doc_id")
        if max_file_size <= SMALL_FILE_BYTES
        else docs
    )


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(F.col(column).cast("string"), lit("")))


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Return ``KEY``, ``doc_id`` and ``text``, nesting the input in ``row`` to avoid name clashes."""
    input_cols = [
        F.col("`{}`".format(name.replace("`", "``"))) for name in docs.columns
    ]
    doc_id = F.col("doc_id").cast("long")
    hash_inputs = (
        part for col in input_cols for part in (col.isNull(), col.cast("string"))
    )
    return docs.select(
        coalesce(doc_id, lit(_LAST_ID)).alias("doc_order"),
        xxhash64(*hash_inputs).alias("doc_hash"),
        doc_id.alias("doc_id"),
        sanitize_text().alias("text"),
        struct(*input_cols).alias("row"),
    )


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Stage the DataFrame in the shared directory and let Spark clean up upstream shuffle files.

    This limits an operator's peak disk usage to its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def add_running_totals(
    df: DataFrame,
    sum_columns: Mapping[str, str],
    *,
    bucket: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals that include the current row.

    ``sum_columns`` maps output columns to the input columns to sum. Rows are ordered by ``bucket``,
    then by ``order``. Each task processes either one bucket's rows or one total per bucket, so a
    ``within`` group never has to fit in a single task.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*within, "_bucket").orderBy(*order).rowsBetween(*frame)
    )
    bucketed = df.withColumn("_bucket", bucket)
    bucket_offsets = (
        bucketed.groupBy(*within, "_bucket")
        .agg(*(F.sum(source).alias(name) for name, source in sum_columns.items()))
        .withColumns(
            {
                name: F.sum(name).over(bucket_window) - F.col(name)
                for name in sum_columns
            }
        )
    )
    return (
        lookup(
            bucketed, bucket_offsets, [*within, "_bucket"], "inner", nulls_match=True
        )
        .withColumns(
            {
                name: F.col(name) + F.sum(source).over(row_window)
                for name, source in sum_columns.items()
            }
        )
        .drop("_bucket")
    )
