"""Jobs that read the YAML policy documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstone.functions.text import join_with_commas
from wardstone.operators import policies
from wardstone.operators.rulebook import ROUTE_LISTS
from wardstone.plans.inputs import load_current_policies
from wardstone.sources.policy_documents import (
    VALID_POLICY_FILTER,
    parse_policies,
    read_policy_files,
)
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table


def policy_file_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    documents: str | None = None,
) -> DataFrame:
    """Validate every version of the policy documents and select each policy's current version.

    Reads YAML files from the ``documents`` path if given, otherwise the ``policy_files`` table.
    Writes all parsed ``versions``, the ``current_policies`` and a ``quarantine`` of invalid files.
    """
    if documents:
        files_df = read_policy_files(spark, documents)
    else:
        files_df = read_table(spark, data_dir, "policy_files")
    store = TableStore(spark, output)
    versions_df = store.publish("versions", parse_policies(files_df))
    published_dfs = store.publish_all(
        current_policies=policies.current_policies(versions_df),
        quarantine=versions_df.filter(f"NOT {VALID_POLICY_FILTER}").select(
            *files_df.drop("content").columns, "status"
        ),
    )
    return policies.with_is_current(
        versions_df, published_dfs["current_policies"]
    ).selectExpr(
        "file_id",
        "file_path",
        "status",
        "policy_id",
        "version",
        f"if({VALID_POLICY_FILTER}, bigint(size(tables)), NULL) AS table_count",
        "is_current",
    )


def policy_usage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current policies into permitted and prohibited uses per table."""
    return policies.usage_rules(load_current_policies(spark, data_dir))


def policy_transfer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the transfer rules of the current policies into one row per table and route."""
    return policies.transfer_rules(load_current_policies(spark, data_dir))


def flatten_policy_table_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten classification, masking, training, ownership and retention settings per table."""
    return policies.table_settings(load_current_policies(spark, data_dir))


def compile_policy_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compile the current policies into the instructions and rules used to evaluate requests.

    Writes ``deployed_rules`` with the schema of the input table of that name, and returns the rules
    with their array columns as comma-separated strings.
    """
    column_details_df = read_table(spark, data_dir, "column_details")
    compiled_df = policies.build_deployable_rules(
        load_current_policies(spark, data_dir), column_details_df
    )
    published_df = TableStore(spark, output).publish("deployed_rules", compiled_df)
    return published_df.withColumns(
        {name: join_with_commas(name) for name in ROUTE_LISTS.values()}
    )


def policy_serving_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the current policies and deployed rules, in both directions."""
    rules_df = read_table(spark, data_dir, "deployed_rules")
    return policies.diff_deployed_rules(
        load_current_policies(spark, data_dir), rules_df
    )
