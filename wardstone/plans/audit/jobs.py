"""Jobs that explain and aggregate decisions and replay past requests against alternative rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardstone.functions.request import AUTHORIZATION
from wardstone.functions.routing import classify_drift
from wardstone.operators import (
    decision_log,
    explanations,
    history,
    policies,
    replies,
    trace,
)
from wardstone.operators.decide import authorize
from wardstone.operators.rulebook import Rulebook
from wardstone.plans.inputs import (
    load_decidable_requests,
    evidence,
    build_explaining_decider,
    load_parsed_policies,
    load_current_policies,
)
from wardstone.sources.policy_documents import VALID_POLICY_FILTER
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_requests, read_table


def decision_rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that match each request, in order of precedence, with instructions."""
    matched_rules = trace.rule_trace(
        read_requests(spark, data_dir, AUTHORIZATION),
        Rulebook.load(spark, data_dir),
        read_table(spark, data_dir, "deployed_rules"),
    )
    rule_columns = (
        "rule_id",
        "effect",
        "is_enforced",
        "weight",
        "precedence",
        "instruction_title",
    )
    return matched_rules.select("request_id", *rule_columns)


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's allow, conditional and deny scores from matching rule weights."""
    requests = read_requests(spark, data_dir, AUTHORIZATION)
    return trace.rule_scores(requests, Rulebook.load(spark, data_dir))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and takes precedence, to find heavily used and unused rules."""
    requests = read_requests(spark, data_dir, AUTHORIZATION)
    return trace.rule_hits(requests, Rulebook.load(spark, data_dir))


def explain_decisions(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Return the latest logged decision for each explain request's evidence id.

    Reads the external service's replies by default. If ``log`` is set, reads the ``decision_log``
    that another job maintains in that output directory.
    """
    explain_requests = read_requests(spark, data_dir, "explain")
    return history.explain(explain_requests, evidence(spark, data_dir, log))


def decision_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Explain decisions in full by evidence id: rules, instructions, scores, columns to mask.

    Requests missing from ``decision_log`` are decided and logged first. Explanations, optionally
    filtered by evidence ``ids``, are then read from the log so later rule changes don't affect them.
    """
    log = decision_log.open_log(TableStore(spark, output))
    requests = load_decidable_requests(spark, data_dir)
    decision_log.append_new(log, requests, build_explaining_decider(spark, data_dir))
    explanations_df = explanations.flattened(decision_log.read_log(log))
    return (
        explanations_df.filter(col("evidence_id").isin(*ids))
        if ids
        else explanations_df
    )


def decision_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up decisions by table, use and role, with subtotals, for an audit dashboard."""
    requests = read_requests(spark, data_dir, AUTHORIZATION)
    return history.decision_rollup(requests, Rulebook.load(spark, data_dir))


def decision_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables and purposes that no rule covers, with the requests in each gap."""
    return history.find_coverage_gaps(
        read_table(spark, data_dir, "governed_tables"),
        read_table(spark, data_dir, "deployed_rules"),
        read_requests(spark, data_dir, AUTHORIZATION),
    )


def request_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the policy snapshot in effect at request time."""
    valid_replies = replies.parse_valid_replies(
        read_table(spark, data_dir, "recorded_responses")
    )
    return history.join_snapshots_as_of(
        read_requests(spark, data_dir), replies.extract_snapshots(valid_replies)
    )


def policy_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the policy versions that covered its table at request time."""
    versions = load_parsed_policies(spark, data_dir).filter(VALID_POLICY_FILTER)
    return history.join_policies_as_of(
        read_requests(spark, data_dir, AUTHORIZATION), versions
    )


def recorded_decision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged authorization calls against the current rules and report decision drift."""
    responses = read_table(spark, data_dir, "recorded_responses")
    requests = replies.extract_recorded_requests(
        replies.parse_valid_replies(responses, replies.AUTHORIZE_TOOL)
    )
    return authorize(
        requests, Rulebook.load(spark, data_dir), ["log_id", "recorded_decision"]
    ).select(
        "log_id",
        "recorded_decision",
        col("decision").alias("current_decision"),
        "reason_codes",
        classify_drift("recorded_decision", "decision").alias("drift"),
    )


def offline_mode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between offline and rule-based decisions to measure offline accuracy."""
    requests = load_decidable_requests(spark, data_dir)
    return history.offline_drift(requests, Rulebook.load(spark, data_dir))


def unenforced_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which decisions would change if advisory and monitor rules were enforced."""
    rulebook = Rulebook.load(spark, data_dir)
    requests = read_requests(spark, data_dir, AUTHORIZATION)
    return history.find_changed_decisions(
        requests, rulebook, rulebook.fully_enforced(), "enforced"
    )


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which past requests would get a different decision if the policies were redeployed."""
    rulebook = Rulebook.load(spark, data_dir)
    current_policies = load_current_policies(spark, data_dir)
    updated_rulebook = rulebook.with_uses_replaced(
        policies.explode_policy_tables(current_policies),
        policies.usage_rules(current_policies),
    )
    requests = read_requests(spark, data_dir, AUTHORIZATION)
    return history.find_changed_decisions(requests, rulebook, updated_rulebook, "new")
