"""Tests for enforcement job outputs and idempotency. All personal data is synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests import awkward
from tests.example import (
    CUSTOMERS,
    EVENTS,
    EXPORTS,
    TABLES,
    make_review,
    make_rule,
    table,
    make_transfer_rule,
)
from tests.support import (
    index_by,
    collect_dicts,
    read_report,
    read_output_rows,
    read_input_rows,
)
from wardstone.operators import masking
from wardstone.operators.joins import union_by_name
from wardstone.operators.retention import RetentionSchedule, with_disposition
from wardstone.operators.subjects import estimate_distinct_count
from wardstone.plans.enforcement import jobs

SAMPLE_CUSTOMER = {
    "customer_id": 1,
    "customer_name": "Ada",
    "email": "ada@mail.example",
    "region": "EU",
    "account_status": "active",
}


def test_role_determines_masking_and_output_path(spark, example_with, output):
    input_dir = example_with(customers=[SAMPLE_CUSTOMER])

    def get_name_and_email(role):
        return tuple(
            jobs.masked_customers(spark, input_dir, output, role=role).first()[2:4]
        )

    assert get_name_and_email("DATA_ANALYST") == ("[REDACTED]", "a**@mail.example")
    assert get_name_and_email(" privacy_officer") == ("Ada", "ada@mail.example")
    analyst_df = spark.read.parquet(
        f"{output}/customers/DATA_ANALYST", recursiveFileLookup=True
    )
    assert [row.customer_name for row in analyst_df.collect()] == ["[REDACTED]"]


def test_writes_separate_output_directory_per_role(spark, example_with, output):
    input_dir = example_with(
        support_tickets=[{"ticket_id": "t", "ticket_text": "Call me"}]
    )
    jobs.masked_tickets_by_role(spark, input_dir, output)
    for role, expected_text in (("CARE_AGENT", "[REDACTED]"), ("CARE_LEAD", "Call me")):
        rows = read_output_rows(spark, output, f"support_tickets/{role}")
        assert [row["ticket_text"] for row in rows] == [expected_text]


def test_minimized_table_drops_masked_columns(spark, example_with, output):
    jobs.minimized_customers(spark, example_with(customers=[SAMPLE_CUSTOMER]), output)
    (row,) = read_output_rows(spark, output, "minimized_customers")
    assert SAMPLE_CUSTOMER.keys() - row.keys() == {"customer_name", "email"}


def test_rollup_raises_if_masked_columns_remain(spark, example_dir, monkeypatch):
    monkeypatch.setattr(masking, "visible", lambda names, masks, role: list(names))
    with pytest.raises(RuntimeError, match="masked column"):
        jobs.minimized_revenue_rollup(spark, example_dir)


def test_prohibited_extract_is_blocked_and_reported(spark, example_with, output):
    extracts_df = jobs.guarded_customer_extracts(
        spark, example_with(customers=[SAMPLE_CUSTOMER]), output
    )
    names = sorted(row.extract_name for row in extracts_df.collect())
    assert names == ["eu_detail", "support_contacts"]
    blocked = {"extract_name": "marketing_contacts", "reason": "PROHIBITED_USE"}
    assert read_report(spark, output, "blocked_extracts") == [blocked]


def test_row_access_counts_reconcile_with_input(spark, awkward_dir, output):
    visible_rows = jobs.region_row_access(
        spark, awkward_dir, output, regions=["NA"]
    ).collect()
    assert {row.region for row in visible_rows if row.table_name == "customers"} == {
        "NA"
    }
    for name, counts in index_by(
        "table_name", read_report(spark, output, "row_access_counts")
    ).items():
        flags = [row.flagged for row in visible_rows if row.table_name == name]
        assert (
            counts["rows"]
            == len(awkward.TABLES[name])
            == len(flags) + counts["dropped"]
        )
        assert counts["flagged"] == sum(flags)


@pytest.mark.parametrize(
    "period", [(30, "day"), (0, "month"), (1, "month"), (13, "month"), (1, "year")]
)
def test_retention_action_applies_only_on_or_after_expiry_date(spark, period):
    timestamps_df = spark.range(0, 2400, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2022-12-01 00:00:00' + make_dt_interval(0, id * 12) AS at"
    )
    month_boundaries = [
        "2024-02-28",
        "2024-02-29",
        "2024-03-30",
        "2024-04-30",
        "2025-02-28",
        "2025-03-01",
    ]
    dispositions_df = union_by_name(
        with_disposition(
            timestamps_df, "at", RetentionSchedule(*period, "delete"), sweep_date
        ).withColumn("day", lit(sweep_date))
        for sweep_date in map(date.fromisoformat, month_boundaries)
    )
    assert dispositions_df.filter(
        "(disposition = 'delete') != (expires_on <= day)"
    ).isEmpty()


def test_retention_sweep_archives_idempotently_and_omits_deleted_rows(
    spark, example_with, output
):
    leap_day_row = {**SAMPLE_CUSTOMER, "closed_date": date(2024, 2, 29)}
    input_dir = example_with(
        governed_tables=[
            table(CUSTOMERS, retention_period="1 year", retention_action="archive"),
            table(EVENTS, retention_period="30 days", retention_action="delete"),
        ],
        customers=[
            SAMPLE_CUSTOMER,
            leap_day_row,
            leap_day_row,
            {**SAMPLE_CUSTOMER, "closed_date": date(2024, 3, 1)},
        ],
        product_usage_events=[{"event_id": 1, "event_ts": datetime(2020, 1, 1)}],
    )
    for sweep_date, archived_count in (
        (date(2025, 2, 28), 2),
        (date(2025, 2, 28), 2),
        (date(2025, 3, 1), 3),
    ):
        jobs.retention_sweep(spark, input_dir, output, sweep_date=sweep_date)
        assert (
            len(read_output_rows(spark, output, "archive/customers")) == archived_count
        )
        assert (
            len(read_output_rows(spark, output, "kept/customers")) == 4 - archived_count
        )
    assert (
        read_output_rows(spark, output, "archive/customers")[0]["email"]
        == SAMPLE_CUSTOMER["email"]
    )
    assert read_output_rows(spark, output, "kept/product_usage_events") == []
    assert not Path(output, "archive/product_usage_events").exists()
    counts = {
        r["disposition"]: r["count"] for r in read_report(spark, output, "sweep_counts")
    }
    assert counts == {"keep": 1, "archive": 3, "delete": 1}
    purge_paths = [
        r["path"]
        for r in read_report(spark, output, "to_purge")
        if "customers" in r["name"]
    ]
    assert [spark.read.parquet(path).count() for path in purge_paths] == [2, 2]


def test_export_is_idempotent_and_releases_held_rows_after_approval(
    spark, example_with, output
):
    route = {
        "export_batch_id": "b",
        "destination_jurisdiction": "US",
        "consumer_jurisdiction": "EU",
    }
    systems = ("BILLING_BUREAU", "billing_bureau", "PARTNER_CRM", "ADS_PLATFORM", None)
    staged_rows = [
        {**SAMPLE_CUSTOMER, **route, "export_id": "x", "destination_system": s}
        for s in systems
    ]

    def export_and_count(reviews):
        jobs.governed_export(
            spark, example_with(customer_exports=staged_rows, reviews=reviews), output
        )
        return Counter(
            (row["destination"], row["email"])
            for row in read_output_rows(spark, output, "outbox")
        )

    billing_counts = {("BILLING_BUREAU", "ada@mail.example"): 2}
    assert export_and_count([]) == billing_counts
    report = read_report(spark, output, "not_released")
    assert sorted(row["outcome"] for row in report) == [
        "denied",
        "held",
        "needs_context",
    ]
    assert "ada" not in str(report).lower()
    for _ in range(2):
        outbox_counts = export_and_count([make_review("r", "b", "approve")])
        assert outbox_counts == {
            **billing_counts,
            ("PARTNER_CRM", "a**@mail.example"): 1,
        }


def test_new_rows_with_existing_ids_are_exported_exactly_once(
    spark, example_with, output
):
    route = {"destination_jurisdiction": "US", "consumer_jurisdiction": "EU"}
    ada = {
        **SAMPLE_CUSTOMER,
        **route,
        "export_id": "x",
        "destination_system": "BILLING_BUREAU",
    }
    bo = {**ada, "customer_name": "Bo", "email": "bo@mail.example"}
    for staged_rows in ([ada], [ada, bo, ada, bo], [ada, bo, ada, bo]):
        jobs.governed_export(spark, example_with(customer_exports=staged_rows), output)
        outbox_counts = Counter(
            row["email"] for row in read_output_rows(spark, output, "outbox")
        )
        assert outbox_counts == Counter(row["email"] for row in staged_rows)


def test_default_deny_blocks_only_unlisted_routes(spark, example_with):
    any_jurisdiction = {
        "destination_jurisdictions": ["*"],
        "consumer_jurisdictions": ["*"],
    }
    route = {"destination_jurisdiction": "US", "consumer_jurisdiction": "EU"}
    rules = [
        *TABLES["deployed_rules"],
        make_transfer_rule("otherwise", EXPORTS, "deny", ["*"], **any_jurisdiction),
    ]
    staged_rows = [
        {**route, "destination_system": system}
        for system in ("BILLING_BUREAU", "OTHER")
    ]
    result_df = jobs.governed_export(
        spark, example_with(deployed_rules=rules, customer_exports=staged_rows)
    )
    assert {row[2:4] for row in result_df.collect()} == {
        ("BILLING_BUREAU", "released"),
        ("OTHER", "denied"),
    }


def test_denied_release_returns_no_rows_and_records_decision(
    spark, example_with, output
):
    deny_rule = make_rule("ban", EVENTS, "prohibited_use", {"uses": ["analytics"]})
    input_dir = example_with(
        deployed_rules=[*TABLES["deployed_rules"], deny_rule],
        product_usage_events=[{"event_id": 1, "region": "EU"}],
    )
    assert jobs.governed_event_release(spark, input_dir, output).collect() == []
    (record,) = read_report(spark, output, "release_decision")
    assert record["decision"] == "DENY" and record["evidence_id"]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_subject_counts_are_exact_at_low_cardinality(spark, request, data):
    input_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for row in read_input_rows(input_dir, "product_usage_events"):
        groups[
            row["region"], row["event_ts"] and row["event_ts"].date().replace(day=1)
        ].append(row)
    expected = {
        (
            *key,
            len(rows),
            *(len({r[c] for r in rows} - {None}) for c in ("customer_id", "device_id")),
        )
        for key, rows in groups.items()
    }
    assert set(jobs.approx_data_subject_counts(spark, input_dir).collect()) == expected


def test_high_cardinality_estimates_are_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    def estimate_counts(num_copies, num_partitions):
        range_df = spark.range(0, 400_000 * num_copies, numPartitions=num_partitions)
        ids_df = range_df.selectExpr("id % 400000 AS id")
        counts_df = ids_df.groupBy(expr("id % 4 AS part")).agg(
            estimate_distinct_count("id").alias("found")
        )
        return {row["part"]: row["found"] for row in collect_dicts(counts_df)}

    baseline = estimate_counts(1, 1)
    assert all(
        estimate == pytest.approx(100_000, rel=0.04) for estimate in baseline.values()
    )
    assert estimate_counts(3, 7) == baseline
