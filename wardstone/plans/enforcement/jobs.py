"""Jobs that mask, filter, expire and export the governed data.

These jobs scan the largest tables in full. Only the export shuffles their rows: the others collect
each table's catalogue metadata first and apply it as filters and projections.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper

from wardstone.functions import verdicts
from wardstone.operators import (
    exports,
    extracts,
    masking,
    retention,
    row_access,
    subjects,
)
from wardstone.operators.decide import authorize
from wardstone.operators.extracts import Extract
from wardstone.operators.joins import union_by_name
from wardstone.operators.rulebook import ROUTE, TABLE, Rulebook
from wardstone.plans.inputs import create_requests
from wardstone.sources.schemas import GOVERNED_TABLES, get_qualified_table_name
from wardstone.sources.store import TableStore, get_role_table_name, run_concurrently
from wardstone.sources.tables import create_literal_df, read_table

ANALYST = "DATA_ANALYST"
HOME_REGIONS = ("EU", "CA")

# A fixed default date keeps reruns deterministic. Scheduled runs pass their own date.
SWEEP_DATE = date(2026, 7, 1)

EVENTS = "product_usage_events"
REGIONAL_TABLES = ("customers", EVENTS, "support_tickets")

ACTIVE = "account_status = 'active'"
DRAFT_ROLLUP_KEYS = ("region", "customer_name", "email")

# Predefined extracts of the customer table.
EXTRACTS = {
    "eu_detail": Extract("analytics", "region = 'EU'", ("customer_id", "email", "arr")),
    "support_contacts": Extract("support", ACTIVE, ("customer_name", "email")),
    "marketing_contacts": Extract("marketing", ACTIVE, ("customer_name", "email")),
}


def masked_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    role: str = ANALYST,
) -> DataFrame:
    """Publish ``customers/<role>`` with the catalogue's column masks applied for the role."""
    customers_df, masks = _read_table_with_masks(spark, data_dir, "customers")
    masked_df = masking.mask_rows(customers_df, masks, role)
    return TableStore(spark, output).publish(
        get_role_table_name("customers", role), masked_df
    )


def masked_usage_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    role: str = ANALYST,
) -> DataFrame:
    """Publish ``product_usage_events/<role>``, with masked ids still usable in counts and joins."""
    events_df, masks = _read_table_with_masks(spark, data_dir, EVENTS)
    masked_df = masking.mask_rows(events_df, masks, role)
    return TableStore(spark, output).publish(
        get_role_table_name(EVENTS, role), masked_df
    )


def masked_tickets_by_role(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    roles: Sequence[str] = ("CARE_AGENT", "CARE_LEAD"),
) -> DataFrame:
    """Publish ``support_tickets/<role>`` for each role, masking the text for non-exempt roles."""
    tickets_df, masks = _read_table_with_masks(spark, data_dir, "support_tickets")
    table_names = {role: get_role_table_name("support_tickets", role) for role in roles}
    masked_dfs = {
        name: masking.mask_rows(tickets_df, masks, role)
        for role, name in table_names.items()
    }
    published_dfs = TableStore(spark, output).publish_all(**masked_dfs)
    return union_by_name(
        published_dfs[table_names[role]].select(lit(role).alias("actor_role"), "*")
        for role in table_names
    )


def minimized_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``minimized_customers`` without any column that would need masking.

    The returned DataFrame has the dropped columns as nulls and lists them in ``withheld_columns``.
    """
    df, masks = _read_table_with_masks(spark, data_dir, "customers")
    published_df = TableStore(spark, output).publish(
        "minimized_customers", masking.drop_masked_columns(df, masks)
    )
    null_cols = {name: lit(None).cast(df.schema[name].dataType) for name in masks}
    withheld_col = lit(",".join(sorted(masks))).alias("withheld_columns")
    return published_df.withColumns(null_cols).select(*df.columns, withheld_col)


def active_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approved rollup: recurring revenue of active customers by region."""
    active_df = read_table(spark, data_dir, "customers").filter(ACTIVE)
    return active_df.groupBy("region", "account_status").agg(F.sum("arr").alias("arr"))


def minimized_revenue_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str] = (ANALYST, "PRIVACY_OFFICER"),
) -> DataFrame:
    """Aggregate revenue for each role by whichever of region, name and email the role may see.

    Before it runs, each revised rollup is audited as a statement, like any submitted SQL.
    """
    customers_df, masks = _read_table_with_masks(spark, data_dir, "customers")
    keys_by_role = {
        role: masking.visible(DRAFT_ROLLUP_KEYS, masks, role) for role in roles
    }
    column_details_df = read_table(spark, data_dir, "column_details")
    extracts.validate_grouping_keys(
        column_details_df, get_qualified_table_name("customers"), keys_by_role
    )
    rollups_df = union_by_name(
        masking.rollup_by_allowed_keys(
            customers_df.filter(ACTIVE), DRAFT_ROLLUP_KEYS, keys, "arr"
        ).withColumn("actor_role", lit(role))
        for role, keys in keys_by_role.items()
    )
    return rollups_df.select("actor_role", *DRAFT_ROLLUP_KEYS, "dropped_columns", "arr")


def guarded_customer_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    role: str = ANALYST,
) -> DataFrame:
    """Run the predefined customer extracts with masking. Prohibited purposes return no rows.

    Writes the ``blocked_extracts`` report as JSON.
    """
    rules_df = read_table(spark, data_dir, "deployed_rules")
    blocked_names = extracts.find_prohibited_extracts(
        EXTRACTS, rules_df, get_qualified_table_name("customers")
    )
    report_rows = (
        {"extract_name": name, "reason": verdicts.PROHIBITED_USE}
        for name in blocked_names
    )
    TableStore(spark, output).report(
        "blocked_extracts",
        create_literal_df(spark, report_rows, "extract_name string, reason string"),
    )
    customers_df, masks = _read_table_with_masks(spark, data_dir, "customers")
    return extracts.extract_all(customers_df, EXTRACTS, blocked_names, masks, role)


def region_row_access(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    regions: Sequence[str] = HOME_REGIONS,
) -> DataFrame:
    """Apply row-level access rules: enforced rules drop rows outside ``regions``, others flag them.

    Reports each table's dropped and flagged row counts in ``row_access_counts``.
    """
    access_modes = row_access.load_row_access_modes(
        read_table(spark, data_dir, "deployed_rules"),
        [*map(get_qualified_table_name, REGIONAL_TABLES)],
    )
    visible_dfs, count_dfs = [], []
    for name in REGIONAL_TABLES:
        df = read_table(spark, data_dir, name)
        access_mode = access_modes.get(get_qualified_table_name(name))
        restricted_df = row_access.restrict_rows(df, access_mode, regions)
        visible_dfs.append(
            restricted_df.select(
                *_row_key(name, df), "customer_id", "region", "flagged"
            )
        )
        counts_df = row_access.count_restricted_rows(df, access_mode, regions)
        count_dfs.append(counts_df.selectExpr(f"'{name}' AS table_name", "*"))
    TableStore(spark, output).report("row_access_counts", union_by_name(count_dfs))
    return union_by_name(visible_dfs)


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    sweep_date: date = SWEEP_DATE,
) -> DataFrame:
    """Apply each table's retention period to its rows and keep, archive or delete them.

    Overwrites ``kept/<table>``, appends rows not yet archived to ``archive/<table>``, and reports
    ``sweep_counts``. Rows due for deletion are not written; the ``to_purge`` report lists the
    directories from earlier sweeps that may still contain them.
    """
    schedules = retention.load_schedules(
        read_table(spark, data_dir, "governed_tables"),
        [*map(get_qualified_table_name, GOVERNED_TABLES)],
    )
    store = TableStore(spark, output)
    outcome_dfs, writes = [], []
    for name, trigger_col in retention.TRIGGER_COLUMNS.items():
        df = read_table(spark, data_dir, name)
        schedule = schedules.get(get_qualified_table_name(name))
        disposition_df = retention.with_disposition(
            df, trigger_col, schedule, sweep_date
        )
        outcome_dfs.append(
            disposition_df.select(*_row_key(name, df), "expires_on", "disposition")
        )
        is_due = retention.is_due(trigger_col, schedule, sweep_date)
        writes.append(partial(store.publish, f"kept/{name}", df.filter(~is_due)))
        if schedule and schedule.action == retention.ARCHIVE:
            writes.append(
                partial(
                    store.table(f"archive/{name}").append_missing, df.filter(is_due)
                )
            )
    counts_df = union_by_name(outcome_dfs).groupBy("table_name", "disposition").count()
    run_concurrently(spark, *writes, partial(store.report, "sweep_counts", counts_df))
    store.report_superseded(*(f"kept/{name}" for name in retention.TRIGGER_COLUMNS))
    return union_by_name(outcome_dfs)


def governed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the transfer rules to staged export rows: release, hold or deny, and anonymize.

    Appends released rows to ``outbox``, partitioned by destination system, skipping rows sent by an
    earlier run. Overwrites ``outcomes`` and the ``not_released`` report, which omits customer
    identities. The ``outbox_secret`` table holds the key for the digests that identify sent rows
    and must not be shared with recipients.
    """
    store = TableStore(spark, output)
    outcomes_df, secret = run_concurrently(
        spark,
        partial(_load_export_outcomes, spark, data_dir),
        partial(_get_or_create_outbox_secret, store),
    )
    governed_df = exports.anonymize_identities(
        exports.with_row_digest(outcomes_df, secret)
    )
    governed_df = store.publish("outcomes", governed_df)
    outbox = store.table("outbox")
    released_df = governed_df.filter(exports.RELEASED).withColumn(
        "destination", upper("destination_system")
    )
    if outbox.exists():
        released_df = exports.filter_unsent_rows(
            released_df, outbox.read(released_df.schema)
        )
    withheld_df = governed_df.filter(f"NOT {exports.RELEASED}").select(
        "export_id", "export_batch_id", *ROUTE, "outcome"
    )
    run_concurrently(
        spark,
        partial(outbox.append, released_df),
        partial(store.report, "not_released", withheld_df),
    )
    return governed_df.select(
        "export_id",
        "export_batch_id",
        "destination_system",
        "outcome",
        "anonymized",
        "customer_name",
        "email",
    )


def export_batch_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``manifest``: counts of rows and people released or withheld per batch and route."""
    return TableStore(spark, output).publish(
        "manifest", exports.build_manifest(_load_export_outcomes(spark, data_dir))
    )


def governed_event_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    role: str = ANALYST,
    intended_use: str = "analytics",
    regions: Sequence[str] = HOME_REGIONS,
    sweep_date: date = SWEEP_DATE,
) -> DataFrame:
    """Release product events with every control: authorization, retention, row access, masking.

    Writes ``released_events/<role>`` and the ``release_decision`` with its evidence id. No rows are
    released if the intended use is denied or undecided.
    """
    table_name = get_qualified_table_name(EVENTS)
    events_df = read_table(spark, data_dir, EVENTS)
    rules_df = read_table(spark, data_dir, "deployed_rules")
    rulebook = Rulebook.load(spark, data_dir).about(table_name)
    request = {
        "table_name": table_name,
        "intended_use": intended_use,
        "actor_role": role,
    }
    decision_df = authorize(
        create_requests(spark, request), rulebook, list(request)
    ).select(
        *request,
        "decision",
        "reason_codes",
        verdicts.evidence_id(lit(f"release-{sweep_date}"), *request).alias(
            "evidence_id"
        ),
    )
    store = TableStore(spark, output)
    decision, schedules, access_modes, masks = run_concurrently(
        spark,
        lambda: store.report("release_decision", decision_df).first().decision,
        partial(retention.load_schedules, rulebook.tables, [table_name]),
        partial(row_access.load_row_access_modes, rules_df, [table_name]),
        partial(masking.load_masks, rulebook.columns, table_name, events_df.columns),
    )
    authorized_df = events_df.filter(
        lit(decision in (verdicts.ALLOW, verdicts.CONDITIONAL))
    )
    is_due = retention.is_due(
        retention.TRIGGER_COLUMNS[EVENTS], schedules.get(table_name), sweep_date
    )
    visible_df = row_access.restrict_rows(
        authorized_df.filter(~is_due), access_modes.get(table_name), regions
    )
    return store.publish(
        get_role_table_name("released_events", role),
        masking.mask_rows(visible_df, masks, role),
    )


def approx_data_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct data subjects and devices in the event table per region and month."""
    return subjects.count_monthly_subjects(read_table(spark, data_dir, EVENTS))


def _read_table_with_masks(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, masking.Masks]:
    df = read_table(spark, data_dir, name)
    column_details_df = read_table(spark, data_dir, "column_details")
    return df, masking.load_masks(
        column_details_df, get_qualified_table_name(name), df.columns
    )


def _row_key(name: str, df: DataFrame) -> tuple[Column, Column]:
    return expr(f"'{name}' AS table_name"), expr(f"string({df.columns[0]}) AS row_id")


def _get_or_create_outbox_secret(store: TableStore) -> str:
    secret_table = store.table("outbox_secret")
    if secret_table.exists():
        return secret_table.read().first().secret
    secret = secrets.token_hex(16)
    secret_table.replace(
        create_literal_df(store.spark, [{"secret": secret}], "secret string")
    )
    return secret


def _load_export_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    rules_df = read_table(spark, data_dir, "deployed_rules")
    return exports.with_outcome(
        read_table(spark, data_dir, "customer_exports"),
        rules_df.filter(col(TABLE) == get_qualified_table_name("customer_exports")),
        read_table(spark, data_dir, "reviews"),
    )
