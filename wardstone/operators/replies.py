"""Flatten logged replies from an external decision service into tables.

``parse_replies`` parses each body once, and the other functions consume its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    upper,
    when,
)

from wardstone.functions import json_values as js
from wardstone.functions import reply, routing, verdicts
from wardstone.functions.reply import REPLY
from wardstone.functions.text import all_matches, is_true
from wardstone.functions.times import parse_utc
from wardstone.sources.tables import repartition_small_input

AUTHORIZE_TOOL = "authorize_use"
VALIDATE_TOOL = "validate_query_context"
INSPECT_TOOL = "inspect_data_meaning"

CONTROL_KEYS = ("conditions", "obligations", "required_controls")

DEFAULT_ACTION_MESSAGE = "Review the validation result before proceeding."


def parse_replies(responses: DataFrame, *tools: str) -> DataFrame:
    """Add the parsed ``reply`` and a ``readable`` flag, true if the body is a JSON object."""
    if tools:
        responses = responses.filter(col("tool_name").isin(*tools))
    parsed = js.with_parsed_json(
        repartition_small_input(responses, "log_id"), REPLY, "body"
    )
    return parsed.withColumn("readable", js.is_object(REPLY))


def parse_valid_replies(responses: DataFrame, *tools: str) -> DataFrame:
    """Parse replies and drop malformed ones, optionally filtering to the given ``tools``."""
    return parse_replies(responses, *tools).filter("readable")


def flatten(replies: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each reply's decision, evidence IDs, reasons and rationale, plus ``extra_columns``."""
    return replies.select(
        "log_id",
        reply.text("status").alias("status"),
        reply.decision_label().alias("decision"),
        reply.gate_evidence_id().alias("gate_evidence_id"),
        reply.workflow_evidence_id().alias("workflow_evidence_id"),
        reply.validation_id().alias("validation_id"),
        reply.reason_codes().alias("reason_codes"),
        reply.rationale().alias("rationale"),
        *extra_columns,
    )


def extract_controls(replies: DataFrame) -> DataFrame:
    """Explode each reply's gate, workflow and obligations lists into numbered rows.

    The gate expects controls and obligations in one list, and none for an allowed change. The
    workflow expects separate lists, and shows an obligation given as a single string verbatim.
    """
    entries = replies.select(
        "log_id",
        routing.normalize_decision(reply.decision_label()).alias("decision"),
        reply.text("data.obligations").alias("lone_obligation"),
        *(reply.control_entries(key).alias(key) for key in CONTROL_KEYS),
    )
    control_lists = {
        "gate": when(
            col("decision") != verdicts.ALLOW, reply.merge_controls(*CONTROL_KEYS)
        ),
        "workflow": reply.merge_controls("conditions", "required_controls"),
        "obligations": when(
            isnotnull("lone_obligation"), array("lone_obligation")
        ).otherwise(reply.merge_controls("obligations")),
    }
    return (
        entries.withColumns(control_lists)
        .unpivot("log_id", list(control_lists), "list_name", "entries")
        .selectExpr("log_id", "list_name", "posexplode(entries) AS (position, control)")
        .selectExpr("log_id", "list_name", "position + 1 AS control_no", "control")
    )


def derive_guidance(replies: DataFrame) -> DataFrame:
    """Derive each reply's gate action and the reviewer note for its exception packet."""
    decisions = replies.select(
        "log_id",
        reply.decision_label().alias("decision"),
        reply.advice().alias("advice"),
    )
    normalized_decision = routing.normalize_decision("decision")
    return decisions.select(
        "log_id",
        "decision",
        routing.gate_action(normalized_decision, "advice").alias("gate_action"),
        routing.reviewer_note(normalized_decision, "advice").alias("reviewer_note"),
    )


def route_replies(replies: DataFrame) -> DataFrame:
    """Compute how each downstream consumer would route each reply.

    The gate and the workflow normalize synonyms, the SQL agent only ignores case, and the
    indexer and the tool checks match the raw label exactly.
    """
    decisions = replies.select(
        "log_id",
        reply.decision_label().alias("decision"),
        reply.raw_decision_label().alias("raw_decision"),
    )
    normalized_decision = routing.normalize_decision("decision")
    labels_by_consumer = {
        "gate": normalized_decision,
        "workflow_status": normalized_decision,
        "agent_route": "decision",
        "ingestion_gate": "raw_decision",
        "tool_outcome": "raw_decision",
        "invoke_tool": "raw_decision",
    }
    return decisions.withColumns(
        {
            name: routing.route_decision(name, label)
            for name, label in labels_by_consumer.items()
        }
    )


def repair_validations(replies: DataFrame) -> DataFrame:
    """Fill missing keys in partial query validation replies, preserving null and empty values."""

    def get_or_default(path: str, default: Column) -> Column:
        return when(js.has_key(REPLY, path), reply.string(path)).otherwise(default)

    def select_by_schema(
        nested_value: Column, summary_value: Column, fallback_path: str
    ) -> Column:
        return (
            when(reply.has_decision_object(), nested_value)
            .when(isnotnull(overall_decision), summary_value)
            .otherwise(reply.string(fallback_path))
        )

    overall_decision = reply.text("data.overall_decision")
    default_action = (
        when(overall_decision == verdicts.DENY, "block")
        .when(
            js.get_boolean(REPLY, "data.agent_action.rewrite_required"), "revise_query"
        )
        .when(overall_decision == verdicts.ALLOW, "proceed")
        .otherwise("review_controls")
    )
    default_message = coalesce(
        reply.text(
            "data.agent_action.safe_next_step", "data.agent_action.suggested_next_tool"
        ),
        lit(DEFAULT_ACTION_MESSAGE),
    )
    repaired_columns = {
        "decision": select_by_schema(
            get_or_default("data.decision.decision", overall_decision),
            overall_decision,
            "data.decision",
        ),
        "rationale": select_by_schema(
            get_or_default("data.decision.rationale", reply.text("data.summary")),
            reply.string("data.summary"),
            "data.rationale",
        ),
        "action_type": get_or_default("data.agent_action.type", default_action),
        "action_message": get_or_default("data.agent_action.message", default_message),
        "validation_id": get_or_default(
            "data.validation_id", reply.text("data.agent_action.validation_id")
        ),
        "can_execute_query": js.get_boolean(
            REPLY, "data.agent_action.can_execute_query"
        ),
    }
    return replies.withColumns(repaired_columns).select("log_id", *repaired_columns)


def compute_revision_flags(replies: DataFrame) -> DataFrame:
    """Flag validations whose findings require a query revision, under narrow and wide criteria."""

    def get_code(finding: Column) -> Column:
        return js.get_string(finding, "code")

    def is_column_finding(finding: Column) -> Column:
        return (
            (get_code(finding) == "PII_COLUMN_SELECTED")
            | (js.get_string(finding, "type") == "PII_COLUMN")
            | (get_code(finding) == "MASKING_REQUIRED")
            & isnotnull(js.first_non_empty_string(finding, "column"))
        )

    has_pii_exposure = exists(
        "found", lambda finding: get_code(finding) == "PII_EXPOSED"
    )
    return (
        replies.select("log_id", reply.findings().alias("found"))
        .withColumn("needs_revision", is_true(exists("found", is_column_finding)))
        .select(
            "log_id",
            expr("bigint(size(found)) AS findings"),
            "needs_revision",
            (col("needs_revision") | is_true(has_pii_exposure)).alias(
                "needs_revision_wide"
            ),
        )
    )


def column_masking(replies: DataFrame) -> DataFrame:
    """Return one row per column. ``masking_type`` overrides ``masking.type``, even when null."""
    column_entries = replies.select(
        "log_id",
        reply.string("data.table_name").alias("table_name"),
        posexplode(js.get_array(REPLY, "data.columns")).alias("position", "entry"),
    )
    masking_type = when(
        js.has_key("entry", "masking_type"), js.get_string("entry", "masking_type")
    ).otherwise(js.get_string("entry", "masking.type"))
    return column_entries.filter(js.is_object("entry")).select(
        "log_id",
        expr("position + 1 AS column_no"),
        "table_name",
        js.get_string("entry", "column_name").alias("column_name"),
        masking_type.alias("masking_type"),
    )


def find_reply_problems(parsed: DataFrame) -> DataFrame:
    """Return one row per reply and completeness ``problem``. Also accepts malformed replies."""
    gate_controls = reply.merge_controls(*map(reply.control_entries, CONTROL_KEYS))
    enriched = parsed.withColumns(
        {
            "decides": expr(
                f"readable AND tool_name IN ('{AUTHORIZE_TOOL}', '{VALIDATE_TOOL}')"
            ),
            "has_status": js.has_key(REPLY, "status"),
            "has_data": js.has_key(REPLY, "data"),
            "evidence_id": reply.gate_evidence_id(),
            "unadvised": when(
                reply.advice() == "", routing.normalize_decision(reply.decision_label())
            ),
            "controls": size(gate_controls),
        }
    )
    checks = {
        "unreadable": "NOT readable",
        "missing_status": "readable AND NOT has_status",
        "missing_data": "readable AND NOT has_data",
        "no_evidence": "decides AND evidence_id IS NULL",
        "denial_without_action": f"decides AND unadvised = '{verdicts.DENY}'",
        "condition_without_control": (
            f"decides AND unadvised <=> '{verdicts.CONDITIONAL}' AND controls = 0"
        ),
    }
    return enriched.select("log_id", explode(all_matches(checks)).alias("problem"))


def extract_snapshots(replies: DataFrame) -> DataFrame:
    """Return the distinct policy snapshots referenced by replies, with their effective times."""
    snapshots = replies.select(
        reply.text("snapshot_id").alias("snapshot_id"),
        reply.text("as_of").alias("as_of"),
    )
    return snapshots.distinct().withColumn("as_of", parse_utc("as_of")).dropna()


def by_evidence(replies: DataFrame) -> DataFrame:
    """Return each reply's decision, with one row per non-null decision ID and validation ID."""
    evidence_ids = array(
        reply.text("data.decision_id"), reply.text("data.validation_id")
    )
    keyed_replies = replies.withColumn("evidence_id", explode(evidence_ids)).filter(
        "evidence_id IS NOT NULL"
    )
    return keyed_replies.select(
        "evidence_id",
        "logged_at",
        "log_id",
        reply.decision_label().alias("decision"),
        reply.first_table().alias("table_name"),
        reply.reason_codes().alias("reason_codes"),
        reply.rationale().alias("rationale"),
    )


def extract_recorded_requests(replies: DataFrame) -> DataFrame:
    """Reconstruct the request from each authorization reply, with its ``recorded_decision``."""
    request_fields = (
        "table_name",
        "operation",
        "intended_use",
        "actor_role",
        "consumer_jurisdiction",
    )
    label = reply.text("data.decision")
    return replies.filter(isnotnull(label)).select(
        "log_id",
        routing.normalize_decision(upper(label)).alias("recorded_decision"),
        *(reply.string(f"data.{name}").alias(name) for name in request_fields),
        js.get_string_array(REPLY, "data.columns").alias("column_names"),
        struct(
            reply.string("data.destination.system").alias("system"),
            reply.string("data.destination.jurisdiction").alias("jurisdiction"),
        ).alias("destination"),
    )
