"""Jobs that read the response log of an external decision service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from wardstone.operators import replies
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table, read_text_files


def normalize_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Flatten all response formats into one table of decision, evidence, reasons and rationale.

    Reads JSON files from the ``files`` path if given, otherwise the ``recorded_responses`` table.
    Writes ``responses`` in one pass. Rows whose body is not a JSON object are preserved in full in
    the ``unreadable`` column of the ``intake=quarantine`` partition.
    """
    if files:
        column_mapping = {
            "file_id": "log_id",
            "modified_at": "logged_at",
            "content": "body",
        }
        log_df = read_text_files(spark, files).withColumnsRenamed(column_mapping)
    else:
        log_df = _read_recorded_responses(spark, data_dir)
    intake_col = expr("if(readable, 'accepted', 'quarantine') AS intake")
    unreadable_col = when(~col("readable"), struct(*log_df.columns)).alias("unreadable")
    flattened_df = replies.flatten(
        replies.parse_replies(log_df), intake_col, unreadable_col
    )
    published_df = TableStore(spark, output).publish(
        "responses", flattened_df, ["intake"]
    )
    return published_df.filter("intake = 'accepted'").drop("intake", "unreadable")


def extract_response_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each response's ordered controls and obligations for the gate and the workflow."""
    return replies.extract_controls(_read_parseable_responses(spark, data_dir))


def derive_response_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the release gate's next step and the exception packet note from each response."""
    return replies.derive_guidance(_read_parseable_responses(spark, data_dir))


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged decision as the gate, the workflow, the indexer and each guard would."""
    return replies.route_replies(_read_parseable_responses(spark, data_dir))


def repair_validation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in incomplete query validation responses from their fallback fields."""
    return replies.repair_validations(
        _read_parseable_responses(spark, data_dir, replies.VALIDATE_TOOL)
    )


def flag_required_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statements that need revision, based on the findings of each logged query validation."""
    return replies.compute_revision_flags(
        _read_parseable_responses(spark, data_dir, replies.VALIDATE_TOOL)
    )


def response_column_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged column lookups into one row per column with its masking type."""
    return replies.column_masking(
        _read_parseable_responses(spark, data_dir, replies.INSPECT_TOOL)
    )


def check_response_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that responses have an envelope, evidence, and actionable content where required.

    Writes the ``problems`` table and the ``problem_counts`` JSON report.
    """
    problems_df = replies.find_reply_problems(
        replies.parse_replies(_read_recorded_responses(spark, data_dir))
    )
    store = TableStore(spark, output)
    published_df = store.publish("problems", problems_df)
    store.report("problem_counts", published_df.groupBy("problem").count())
    return published_df


def _read_recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recorded_responses")


def _read_parseable_responses(
    spark: SparkSession, data_dir: str, *tool_names: str
) -> DataFrame:
    return replies.parse_valid_replies(
        _read_recorded_responses(spark, data_dir), *tool_names
    )
