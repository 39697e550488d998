"""Jobs that initialize, update and validate a deployment and remove tables from it.

These jobs only modify tables under ``output``, never their inputs, and are safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from wardstone.functions import request
from wardstone.operators import quality, serving
from wardstone.operators.agents import CUSTOMERS, DRAFTS
from wardstone.operators.decide import decide
from wardstone.operators.discovery import Search
from wardstone.operators.joins import union_by_name
from wardstone.operators.rulebook import TABLE, Rulebook
from wardstone.plans.inputs import load_current_policies, create_requests
from wardstone.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from wardstone.sources.schemas import GOVERNED_TABLES, SCHEMAS, get_qualified_table_name
from wardstone.sources.store import TableStore, run_concurrently
from wardstone.sources.tables import read_table

logger = logging.getLogger(__name__)

GOVERNED_NAMES = tuple(map(get_qualified_table_name, GOVERNED_TABLES))

CLEANED_STORES = (
    "governed_tables",
    "column_details",
    "deployed_rules",
    "recorded_responses",
)

# Smoke test requests, one of each kind that a healthy deployment can handle.
PROBES = (
    {
        "request_id": "transfer_probe",
        "kind": request.AUTHORIZATION,
        "table_name": CUSTOMERS,
        "operation": "export",
        "intended_use": "external_sharing",
        "destination": {"system": "PARTNER_CRM", "jurisdiction": "US"},
        "consumer_jurisdiction": "EU",
    },
    {
        "request_id": "query_probe",
        "kind": request.QUERY,
        **DRAFTS["customer_detail"]._asdict(),
    },
)


def governed_data_load(
    spark: SparkSession, data_dir: str, output: str | None = None, *, crlf: bool = False
) -> DataFrame:
    """Load the governed data tables from ``<name>.csv`` and profile the stored columns.

    Overwrites the four tables, writes corrupt records to ``quarantine/<name>``, and reports
    in ``checks`` whether each table has rows. Set ``crlf`` for files with CRLF line endings.
    """
    store = TableStore(spark, output)

    def load_table(name: str) -> DataFrame:
        raw_df = read_csv(
            spark, f"{data_dir}/{name}.csv", SCHEMAS[name], "\r\n" if crlf else "\n"
        )
        observation = Observation()
        observed_df = raw_df.observe(
            observation, count(CORRUPT_RECORD_COLUMN).alias("misfits")
        )
        stored_df = store.publish(
            name,
            observed_df.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(
                CORRUPT_RECORD_COLUMN
            ),
        )
        # The files are rescanned only if the first scan found corrupt records.
        corrupt_df = raw_df.filter(
            isnotnull(CORRUPT_RECORD_COLUMN) & lit(observation.get["misfits"] > 0)
        )
        store.publish(f"quarantine/{name}", corrupt_df)
        return stored_df

    loaded_tables = run_concurrently(
        spark, *(partial(load_table, name) for name in GOVERNED_TABLES)
    )
    profile = store.publish(
        "profile", quality.profile_columns(dict(zip(GOVERNED_TABLES, loaded_tables)))
    )
    checks = profile.selectExpr(
        "table_name", "'has_rows' AS check_name", "row_count > 0 AS passed"
    )
    store.report("checks", checks.distinct())
    return profile


def serving_tables_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build typed serving tables from raw catalog and rule rows, and return the stored rules.

    Overwrites ``tables``, ``columns``, ``meaning``, ``instructions``, ``usage_rules``,
    ``transfer_rules`` and ``validation_rules``. Invalid rules go to ``rejected``, and required
    rule types that have no rule are reported in ``missing_rule_types``.
    """
    tables = read_table(spark, data_dir, "governed_tables")
    catalog_tables = serving.build_catalog_tables(
        tables, read_table(spark, data_dir, "column_details")
    )
    rule_tables = serving.build_rule_tables(
        read_table(spark, data_dir, "deployed_rules")
    )
    store = TableStore(spark, output)
    stored_tables = store.publish_all(**catalog_tables, **rule_tables)
    overview = serving.build_rule_overview(
        {target: stored_tables[target] for target in rule_tables}
    )
    missing_types = quality.missing_rule_types(
        overview.filter(f"target != '{serving.REJECTED}'")
    )
    for (rule_type,) in store.report("missing_rule_types", missing_types).collect():
        logger.warning("No usable rule of type %s was loaded.", rule_type)
    return overview


def serving_tables_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redeploy the current policies into the ``uses`` table, preserving rows for other tables.

    If ``uses`` doesn't exist yet, it is initialized from the deployed rules.
    """
    uses_table = TableStore(spark, output).table("uses")
    initial_uses = serving.deployed_uses(read_table(spark, data_dir, "deployed_rules"))
    stored_uses = uses_table.create_if_missing(initial_uses)
    return uses_table.replace(
        serving.reload_uses(stored_uses, load_current_policies(spark, data_dir))
    )


def serving_tables_cleanup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = GOVERNED_NAMES,
) -> DataFrame:
    """Remove ``tables`` from governance by deleting their stored catalog, rule and reply log rows.

    A missing store is initialized as a copy of its input. Returns each store's row counts, and
    reports in ``to_purge`` the superseded directories that still contain the removed rows.
    """
    store = TableStore(spark, output)

    def clean_table(name: str) -> DataFrame:
        stored_table = store.table(name)
        before_df = stored_table.create_if_missing(read_table(spark, data_dir, name))
        after_df = stored_table.replace(serving.exclude_tables(before_df, tables))
        combined_df = union_by_name(
            [before_df.selectExpr("1 AS was"), after_df.selectExpr("1 AS remains")]
        )
        return combined_df.selectExpr(
            f"'{name}' AS store_name",
            "count(was) AS rows_before",
            "count(was) - count(remains) AS rows_removed",
            "count(remains) AS rows_after",
        )

    counts = run_concurrently(
        spark, *(partial(clean_table, name) for name in CLEANED_STORES)
    )
    store.report_superseded(*CLEANED_STORES)
    return union_by_name(counts)


def deployment_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test a new deployment: count its tables and evaluate one transfer and one query."""
    rulebook = Rulebook.load(spark, data_dir)
    database, schema, _ = CUSTOMERS.split(".")
    in_database = col(TABLE).startswith(f"{database}.")
    counts = rulebook.tables.agg(
        count_if(in_database).alias("inside"),
        count_if(~in_database).alias("outside"),
        count_if(Search(database, schema).condition()).alias("discovered"),
    )
    probe_results = decide(
        create_requests(spark, *PROBES),
        rulebook.about(CUSTOMERS),
        request.is_query(),
        ["request_id"],
    )
    return union_by_name(
        [
            counts.unpivot([], None, "check_name", "table_count"),
            probe_results.selectExpr("request_id AS check_name", "decision"),
        ]
    )
