"""Tests for query plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tests.example import (
    CUSTOMERS,
    OFFICER_EXEMPTION,
    TABLES,
    make_column,
    make_export_fields,
    make_rule,
    make_transfer_rule,
    make_use_request,
)
from tests.support import make_df, get_physical_plan, override_spark_conf
from wardstone.operators import as_of, decide, masking, quality, row_access
from wardstone.operators.decide import authorize
from wardstone.operators.joins import lookup
from wardstone.operators.rulebook import Rulebook
from wardstone.plans.audit import jobs as audit
from wardstone.plans.responses import jobs as responses
from wardstone.sources.store import StoredTable
from wardstone.sources.tables import read_table, repartition_small_input

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Lower the AQE skew thresholds so that test-sized partitions count as skewed.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def make_range_df(spark, num_rows, *exprs):
    return spark.range(0, num_rows, numPartitions=16).selectExpr(*exprs)


def join_decision_facts(requests_df, rulebook):
    """Return the output of the request-to-facts join that decisions are based on."""
    return decide.lookup_facts(
        requests_df, {"facts": rulebook}, lit(False), ["request_id"]
    )


@pytest.mark.parametrize("adaptive", [True, False], ids=["adaptive", "salted"])
def test_skewed_table_key_is_spread_across_partitions(spark, example_dir, adaptive):
    table_name_expr = (
        f"if(id % 3 = 0, '{CUSTOMERS}', 'A.B.T' || id % 500) AS table_name"
    )
    requests_df = make_range_df(
        spark, 90_000, "string(id) AS request_id", table_name_expr
    )
    rulebook = Rulebook.load(spark, example_dir)
    with override_spark_conf(
        spark,
        NO_BROADCAST | LOW_SKEW_THRESHOLDS | {"spark.sql.adaptive.enabled": adaptive},
    ):
        assert max_partition_fraction(join_decision_facts(requests_df, rulebook)) < 0.1
        decisions_df = authorize(requests_df, rulebook, ["request_id"])
        assert max_partition_fraction(decisions_df) < 0.1
        counts = dict(decisions_df.groupBy("decision").count().collect())
    assert counts == {"CONDITIONAL": 30_000, "UNKNOWN": 60_000}


def test_join_fan_out_does_not_grow_with_rule_or_column_count(spark, example_with):
    def count_joined_rows(**tables):
        requests = [
            make_use_request("all"),
            make_use_request(
                "some", column_names=["email"], **make_export_fields("PARTNER_CRM")
            ),
        ]
        rulebook = Rulebook.load(spark, example_with(**tables))
        return join_decision_facts(
            make_df(spark, requests, "access_requests"), rulebook
        ).count()

    extra_ids = range(2000)
    columns = [
        make_column(CUSTOMERS, f"C{n}", "hash", **OFFICER_EXEMPTION) for n in extra_ids
    ]
    usage_rules = [
        make_rule(f"u{n}", CUSTOMERS, "permitted_use", {"uses": ["analytics", f"{n}"]})
        for n in extra_ids
    ]
    transfer_rules = [
        make_transfer_rule(f"t{n}", CUSTOMERS, "deny", ["PARTNER_CRM", f"{n}"])
        for n in extra_ids
    ]
    assert count_joined_rows() == count_joined_rows(
        column_details=TABLES["column_details"] + columns,
        deployed_rules=TABLES["deployed_rules"] + usage_rules + transfer_rules,
    )


@pytest.mark.parametrize("job", [audit.decision_rule_trace])
def test_retries_are_deduplicated_before_first_shuffle(spark, sample_dir, job):
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        plan = get_physical_plan(job(spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(request_id.*\n(.*)", plan)
    assert shuffle_inputs and "partial_first" in shuffle_inputs[-1]
    assert "REPARTITION" not in plan


@pytest.mark.parametrize("adaptive", [True, False], ids=["adaptive", "salted"])
def test_lookup_matches_join_keys_of_different_types(spark, adaptive):
    int_df = make_range_df(spark, 50, "int(id % 5) AS key")
    bigint_df = make_range_df(spark, 9, "id AS key")
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert lookup(int_df, bigint_df, ["key"], "inner").count() == 50
        assert lookup(bigint_df, int_df, ["key"], "left_semi").count() == 5


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    with override_spark_conf(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        plain_join_df, lookup_join_df = (
            joined_df.groupBy("key").agg(expr("sum(id * count)"))
            for joined_df in (
                df.join(counts_df, "key", "left"),
                lookup(df, counts_df, ["key"]),
            )
        )
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
    assert "skew=true" in get_physical_plan(
        lookup_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)


def test_requests_shuffle_only_for_aggregation_when_rulebook_is_small(
    spark, sample_dir
):
    requests_df = read_table(spark, sample_dir, "access_requests")
    decisions_df = authorize(
        requests_df, Rulebook.load(spark, sample_dir), ["request_id"]
    )
    plan = get_physical_plan(decisions_df.select("request_id", "decision"))
    plan_above_scan, scanned_columns = re.match(
        r"(?s)(.*?)FileScan parquet \[(.*?)\]", plan
    ).groups()
    plan_nodes = re.findall(r"Exchange|partial_\w+|\w+Join", plan_above_scan)
    assert plan_nodes == ["Exchange", "partial_bit_or", "BroadcastHashJoin"]
    assert "request_id" in scanned_columns and "sql_text" not in scanned_columns


def test_rules_for_unreferenced_tables_are_filtered_before_parsing(spark, sample_dir):
    tables_df = spark.sql(f"SELECT '{CUSTOMERS}' AS full_table_name")
    plan = get_physical_plan(
        Rulebook.load(spark, sample_dir).among(tables_df).usage_subjects()
    )
    assert plan.index("parseJson") < plan.index("LeftSemi")


def test_row_filter_and_column_pruning_are_pushed_down(spark, sample_dir):
    customers_df = read_table(spark, sample_dir, "customers")
    masks = masking.load_masks(
        read_table(spark, sample_dir, "column_details"), CUSTOMERS, customers_df.columns
    )
    plan = get_physical_plan(
        masking.drop_masked_columns(
            row_access.restrict_rows(customers_df, row_access.DROP, ["EU"]), masks
        )
    )
    assert "EqualTo(region,EU)" in plan
    assert "email" not in plan and "Exchange" not in plan


def test_reply_json_is_parsed_once_for_all_fields(spark, sample_dir):
    assert (
        get_physical_plan(responses.route_responses(spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_input(spark.range(0, 9, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(0, 9, numPartitions=9), "id")
    )


def test_table_purpose_pairs_are_exploded_after_last_join(spark, sample_dir):
    plan_nodes = re.findall(
        r"Generate|Join",
        get_physical_plan(audit.decision_coverage_gaps(spark, sample_dir)),
    )
    assert plan_nodes[:2] == ["Generate", "Join"]


def test_as_of_join_probes_only_grids_covering_request_time(
    spark, sample_dir, monkeypatch
):
    probe_counts = []

    def lookup_spy(df, *args):
        probe_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(as_of, "lookup", lookup_spy)
    result_df = audit.request_snapshot_as_of(spark, sample_dir)
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and "parseJson" not in get_physical_plan(result_df)
    assert probe_counts[0] < 1.5 * result_df.count()


def test_profiling_does_not_shuffle_long_strings(spark):
    df = make_range_df(
        spark, 30, "if(id = 0, NULL, repeat('é', 5000) || id % 3) AS body"
    )
    assert (
        quality._unpivot_cells(df, 0).selectExpr("max(length(text))").first()[0] == 64
    )
    assert quality.profile_columns({"t": df}).collect() == [
        ("t", "body", 30, 1, 3, 29 * 5001)
    ]


@pytest.mark.parametrize("job", [responses.normalize_responses])
def test_job_with_quarantine_reads_input_files_once(
    spark, sample_dir, monkeypatch, job
):
    input_files = []
    original_write = StoredTable._write

    def write_spy(table, df, kind):
        input_files.extend(df.inputFiles())
        original_write(table, df, kind)

    monkeypatch.setattr(StoredTable, "_write", write_spy)
    job(spark, sample_dir)
    assert (
        sum(
            "change_set_files" in path or "recorded_responses" in path
            for path in input_files
        )
        == 1
    )
