"""Tests for audit and quality reports using small synthetic inputs and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from tests.example import (
    CUSTOMERS,
    NOON,
    ROLLUP_SQL,
    TICKETS,
    make_export_fields,
    make_query_request,
    make_response,
    make_rule,
    make_transfer_rule,
    make_use_request,
)
from tests.support import to_multiset
from wardstone.plans.audit import jobs as audit
from wardstone.plans.responses import jobs as responses

LATER = datetime(2026, 5, 9)

WEIGHTED_RULES = [
    make_rule(
        "allow-a",
        CUSTOMERS,
        "permitted_use",
        {"uses": ["analytics", "resale"]},
        weight="0.70",
    ),
    make_rule(
        "allow-b", CUSTOMERS, "permitted_use", {"uses": ["ANALYTICS"]}, weight="0.70"
    ),
    make_rule("ban", CUSTOMERS, "prohibited_use", {"uses": ["resale"]}, weight="0.40"),
    make_rule(
        "watch", CUSTOMERS, "prohibited_use", {"uses": ["analytics"]}, "monitor", "0.90"
    ),
    make_rule("unreadable", CUSTOMERS, "permitted_use", "{"),
    make_rule("note", CUSTOMERS, "instruction", {}),
    make_transfer_rule("crm", CUSTOMERS, "conditional", ["PARTNER_CRM"], weight="0.60"),
]
WEIGHTED_REQUESTS = [
    make_use_request("analyze"),
    make_use_request("analyze"),
    make_use_request(
        "resell", " hub.main.customers", intended_use="resale", requested_at=LATER
    ),
    make_use_request("export", **make_export_fields("PARTNER_CRM")),
    make_use_request("elsewhere", TICKETS),
    make_query_request("statement", ROLLUP_SQL),
]


def assert_rows_equal(result_df, *expected):
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_offline_drift_classifies_stricter_and_looser_decisions(spark, example_with):
    requests = [
        make_use_request("a", intended_use="marketing"),
        make_use_request("b", intended_use="marketing"),
        make_use_request("c", column_names=["region"]),
        make_use_request("d", intended_use="resale"),
        make_query_request("e", ROLLUP_SQL, intended_use="resale"),
    ]
    assert_rows_equal(
        audit.offline_mode_drift(spark, example_with(access_requests=requests * 2)),
        ("authorization", "DENY", "PROHIBITED_USE", "DENY", "same", 2),
        ("authorization", "ALLOW", "PERMITTED_USE", "CONDITIONAL", "stricter", 1),
        ("authorization", "DENY", "PROHIBITED_USE", "UNKNOWN", "unclear", 1),
        ("query", "DENY", "PROHIBITED_USE", "ALLOW", "looser", 1),
    )


def test_rule_hit_counts_deduplicate_requests_and_respect_precedence(
    spark, example_with
):
    input_dir = example_with(
        deployed_rules=WEIGHTED_RULES, access_requests=WEIGHTED_REQUESTS
    )
    assert_rows_equal(
        audit.rule_hit_counts(spark, input_dir),
        ("allow-a", CUSTOMERS, "permitted_use", 2, 1, LATER),
        ("allow-b", CUSTOMERS, "permitted_use", 1, 0, NOON),
        ("ban", CUSTOMERS, "prohibited_use", 1, 1, LATER),
        ("watch", CUSTOMERS, "prohibited_use", 1, 0, NOON),
        ("unreadable", CUSTOMERS, "permitted_use", 0, 0, None),
        ("crm", CUSTOMERS, "transfer", 1, 1, NOON),
    )


def test_decision_scores_use_max_weight_per_effect(spark, example_with):
    input_dir = example_with(
        deployed_rules=WEIGHTED_RULES, access_requests=WEIGHTED_REQUESTS
    )
    assert_rows_equal(
        audit.decision_scores(spark, input_dir),
        ("analyze", 6, 3, Decimal("0.70"), 0, Decimal("0.90")),
        ("resell", 6, 2, Decimal("0.70"), 0, Decimal("0.40")),
        ("export", 6, 1, 0, Decimal("0.60"), 0),
        ("elsewhere", 0, 0, 0, 0, 0),
    )


def test_controls_are_concatenated_trimmed_and_deduplicated(spark, example_with):
    control_fields = {
        "conditions": [" a ", "", 3, {"z": 1, "b": "é"}],
        "required_controls": "a",
    }
    recorded_responses = [
        make_response(
            1,
            {
                "data": {
                    "decision": "conditional",
                    "obligations": " log ",
                    **control_fields,
                }
            },
        ),
        make_response(2, {"data": {"decision": "approved", "conditions": "x"}}),
    ]
    nested_json = '{"b": "\\u00e9", "z": 1}'
    assert_rows_equal(
        responses.extract_response_controls(
            spark, example_with(recorded_responses=recorded_responses)
        ),
        (1, "gate", 1, "a"),
        (1, "gate", 2, nested_json),
        (1, "gate", 3, "log"),
        (1, "workflow", 1, "a"),
        (1, "workflow", 2, nested_json),
        (1, "obligations", 1, " log "),
        (2, "workflow", 1, "x"),
    )


def test_repair_fills_missing_keys_and_preserves_existing_values(spark, example_with):
    action = {
        "suggested_next_tool": "ask",
        "validation_id": "v",
        "rewrite_required": True,
    }
    preserved_action = {"message": "", "can_execute_query": True}
    payloads = [
        {"overall_decision": "DENY", "summary": "why", "agent_action": action},
        {
            "decision": {"rationale": None},
            "overall_decision": "deny",
            "agent_action": action,
        },
        {
            "decision": {"decision": "Allow"},
            "overall_decision": "ALLOW",
            "agent_action": preserved_action,
        },
        {},
    ]
    recorded_responses = [
        make_response(i, {"data": p}, "validate_query_context")
        for i, p in enumerate(payloads)
    ]
    default_message = "Review the validation result before proceeding."
    assert_rows_equal(
        responses.repair_validation_responses(
            spark, example_with(recorded_responses=recorded_responses)
        ),
        (0, "DENY", "why", "block", "ask", "v", None),
        (1, "deny", None, "revise_query", "ask", "v", None),
        (2, "Allow", None, "proceed", "", None, True),
        (3, None, None, "review_controls", default_message, None, None),
    )
