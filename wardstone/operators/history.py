"""Decision history: explanations, rollups, point-in-time lookups and impact analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lit,
    pmod,
    sequence,
)

from wardstone.functions import request, verdicts
from wardstone.functions.routing import classify_drift
from wardstone.operators import offline
from wardstone.operators.as_of import join_as_of, with_valid_to
from wardstone.operators.decide import authorize, decide, evaluate_rulebooks
from wardstone.operators.joins import (
    deduplicate_requests,
    join_by_request,
    latest_per_key,
    lookup,
    union_by_name,
)
from wardstone.operators.rulebook import ENFORCED, TABLE, Rulebook, explode_uses
from wardstone.sources.tables import create_literal_df

PURPOSES_PER_PAGE = 1000

# Maps each output column to the decision it counts.
DECISION_COUNTS = {
    "allowed": verdicts.ALLOW,
    "conditional": verdicts.CONDITIONAL,
    "denied": verdicts.DENY,
    "undecided": verdicts.UNKNOWN,
}


def explain(requests: DataFrame, decision_log: DataFrame) -> DataFrame:
    """Return the latest logged decision for each request's ``evidence_id``."""
    latest = latest_per_key(
        decision_log, ["evidence_id"], ["logged_at", "log_id"]
    ).withColumn("status", lit("ok"))
    joined = lookup(
        deduplicate_requests(requests, "evidence_id"), latest, ["evidence_id"]
    )
    decision_columns = ("log_id", "decision", "table_name", "reason_codes", "rationale")
    return joined.fillna("error", ["status"]).select(
        "request_id", "evidence_id", "status", *decision_columns
    )


def decision_rollup(requests: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Roll up decision counts by table, use and role. ``depth`` is the number of grouping keys."""
    keys = {
        "table_name": request.table(),
        "intended_use": request.use(),
        "actor_role": request.requester_role(),
    }
    decisions = authorize(requests, rulebook, ["request_id", *keys]).withColumns(keys)
    counts = (
        expr(f"count_if(decision = '{decision}') AS {name}")
        for name, decision in DECISION_COUNTS.items()
    )
    depth = len(keys) - bit_count(grouping_id())
    return (
        decisions.rollup(*keys)
        .agg(depth.alias("depth"), count("*").alias("requests"), *counts)
        .select("depth", *keys, "requests", *DECISION_COUNTS)
    )


def find_changed_decisions(
    requests: DataFrame, current: Rulebook, proposed: Rulebook, prefix: str
) -> DataFrame:
    """Return requests whose reason codes change under ``proposed``. New columns use ``prefix``."""
    new_reason_column = f"{prefix}_reason_codes"
    rulebooks = {"reason_codes": current, new_reason_column: proposed}
    return (
        evaluate_rulebooks(requests, rulebooks, ["request_id", "table_name"])
        .filter(f"reason_codes != {new_reason_column}")
        .select(
            "request_id",
            request.table().alias("table_name"),
            verdicts.decision().alias("decision"),
            "reason_codes",
            verdicts.decision(new_reason_column).alias(f"{prefix}_decision"),
            new_reason_column,
        )
    )


def offline_drift(requests: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count requests by their rulebook decision and the decision offline mode would return."""
    with_offline_decision = (
        requests.withColumn("reason_codes", offline.reason(request.is_query()))
        .withColumn("offline_decision", verdicts.decision())
        .drop("reason_codes")
    )
    return (
        decide(
            with_offline_decision,
            rulebook,
            request.is_query(),
            ["request_id", "kind", "offline_decision"],
        )
        .withColumn("offline_is", classify_drift("decision", "offline_decision"))
        .groupBy("kind", "decision", "reason_codes", "offline_decision", "offline_is")
        .agg(count("*").alias("requests"))
    )


def join_snapshots_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each request with the ``snapshot_id`` and ``as_of`` in effect at request time."""
    # A sentinel version covers the time before the first snapshot, so every request has a match.
    sentinel = create_literal_df(
        requests.sparkSession,
        [{"valid_from": "0001-01-01T00:00:00"}],
        "valid_from timestamp_ntz",
    )
    timeline = union_by_name(
        [snapshots.withColumn("valid_from", col("as_of")), sentinel]
    )
    request_times = requests.select("request_id", "requested_at").distinct()
    joined = join_as_of(
        request_times, "requested_at", with_valid_to(timeline, [], "snapshot_id"), []
    )
    return joined.select("request_id", "requested_at", "snapshot_id", "as_of")


def join_policies_as_of(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each request to the versions of valid ``policies`` covering its table at request time.

    A request with no matching policy gets one row with null policy columns.
    """
    versions = policies.selectExpr(
        "policy_id", "file_id", "version", "tables", "committed_at AS valid_from"
    )
    versions_by_table = with_valid_to(versions, ["policy_id"], "file_id").withColumn(
        TABLE, explode("tables")
    )
    request_keys = requests.select(
        "request_id", "requested_at", request.table().alias(TABLE)
    )
    matches = join_as_of(
        request_keys, "requested_at", versions_by_table.drop("tables"), [TABLE]
    ).selectExpr(
        "request_id",
        "policy_id",
        "file_id",
        "version",
        "valid_to IS NULL AS is_current",
    )
    return join_by_request(deduplicate_requests(requests), matches.distinct(), "left")


def find_coverage_gaps(
    tables: DataFrame, rules: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return (governed table, known purpose) pairs that no rule covers, with request counts.

    Most purposes are uncovered on most tables, so the result is close to a Cartesian product.
    Purposes are hash-bucketed into pages of bounded size, so neither side has to fit in one task
    or a broadcast. Tables are joined to purposes by page and exploded into pairs only at the end.
    """
    uses = explode_uses(rules)
    purposes = uses.select("use_name").distinct()
    num_pages = max(1, math.ceil(purposes.count() / PURPOSES_PER_PAGE))
    page = pmod(F.hash("use_name"), lit(num_pages)).alias("page")
    purposes_by_page = purposes.groupBy(page).agg(
        collect_list("use_name").alias("purposes")
    )
    table_pages = tables.select(
        TABLE, explode(sequence(lit(0), lit(num_pages - 1))).alias("page")
    )
    covered = (
        uses.filter(f"rule_type = 'permitted_use' OR {ENFORCED}")
        .groupBy(TABLE, page)
        .agg(collect_set("use_name").alias("covered"))
    )
    requested_uses = requests.select(
        "request_id", request.table().alias(TABLE), request.use().alias("use_name")
    )
    request_counts = (
        lookup(requested_uses, purposes, ["use_name"], "left_semi")
        .groupBy(TABLE, "use_name")
        .agg(count_distinct("request_id").alias("requests"))
        .groupBy(TABLE, page)
        .agg(expr("map_from_entries(collect_list((use_name, requests))) AS asked"))
    )
    coverage = table_pages.join(covered, [TABLE, "page"], "left").join(
        request_counts, [TABLE, "page"], "left"
    )
    gaps_sql = "explode(array_except(purposes, coalesce(covered, array()))) AS use_name"
    return (
        lookup(coverage, purposes_by_page, ["page"])
        .selectExpr(TABLE, "asked", gaps_sql)
        .selectExpr(TABLE, "use_name", "coalesce(asked[use_name], 0) AS requests")
    )
