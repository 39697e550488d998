"""Test access decisions with worked examples and general invariants."""

import json
from datetime import date

import pytest

from tests import awkward
from tests.example import (
    CUSTOMERS,
    DETAIL_SQL,
    EVENTS,
    ROLLUP_SQL,
    TICKETS,
    make_export_fields,
    make_query_request,
    make_response,
    make_rule,
    make_transfer_rule,
    make_use_request,
)
from tests.support import index_by, collect_dicts, make_df
from wardstone.ask import DecisionLayer
from wardstone.functions import request
from wardstone.operators.decide import decide
from wardstone.operators.rulebook import Rulebook
from wardstone.plans.audit.jobs import decision_explanations
from wardstone.sources.tables import read_table

MASKING_REASON_CODES = "PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED"

CASES = [
    (make_use_request("unknown table", "HUB.MAIN.NOPE"), "UNKNOWN", "TABLE_NOT_FOUND"),
    (
        make_use_request("training", TICKETS, operation="TRAIN"),
        "DENY",
        "AI_TRAINING_BLOCKED",
    ),
    (
        make_use_request("training by use", TICKETS, intended_use="ml_training"),
        "DENY",
        "AI_TRAINING_BLOCKED",
    ),
    (make_use_request("marketing", intended_use="Marketing"), "DENY", "PROHIBITED_USE"),
    (
        make_use_request("padded use", intended_use=" marketing"),
        "UNKNOWN",
        "NO_MATCHING_RULE",
    ),
    (
        make_use_request("no route", **make_export_fields("PARTNER_CRM", consumer="")),
        "UNKNOWN",
        "CONTEXT_REQUIRED",
    ),
    (
        make_use_request("to ads", **make_export_fields("ads_platform")),
        "DENY",
        "TRANSFER_DENIED",
    ),
    (
        make_use_request("to crm", **make_export_fields("PARTNER_CRM")),
        "CONDITIONAL",
        "TRANSFER_CONDITIONAL",
    ),
    (
        make_use_request("elsewhere", **make_export_fields("PARTNER_CRM", "BR")),
        "CONDITIONAL",
        "TRANSFER_DEFAULT",
    ),
    (make_use_request("all columns"), "CONDITIONAL", MASKING_REASON_CODES),
    (
        make_use_request("address", column_names=[" email"]),
        "CONDITIONAL",
        MASKING_REASON_CODES,
    ),
    (
        make_use_request("exempt", actor_role="privacy_officer "),
        "ALLOW",
        "PERMITTED_USE",
    ),
    (
        make_use_request("monitored", column_names=["ARR"], intended_use="reporting"),
        "ALLOW",
        "PERMITTED_USE",
    ),
    (
        make_use_request("advisory permit", EVENTS, column_names=["REGION"]),
        "ALLOW",
        "PERMITTED_USE",
    ),
    (
        make_query_request("rollup", ROLLUP_SQL),
        "ALLOW",
        "NO_RESTRICTED_COLUMNS_SELECTED",
    ),
    (
        make_query_request("filter", f"{ROLLUP_SQL} HAVING max(email) > ''"),
        "ALLOW",
        "NO_RESTRICTED_COLUMNS_SELECTED",
    ),
    (make_query_request("detail", DETAIL_SQL), "CONDITIONAL", MASKING_REASON_CODES),
    (
        make_query_request("star", f"SELECT c.* FROM {CUSTOMERS} c"),
        "CONDITIONAL",
        MASKING_REASON_CODES,
    ),
    (
        make_query_request("resale", DETAIL_SQL, intended_use="resale"),
        "DENY",
        "PROHIBITED_USE",
    ),
    (
        make_query_request("campaign", DETAIL_SQL, intended_use="marketing"),
        "DENY",
        "PROHIBITED_USE,PII_SELECTED_FOR_MARKETING",
    ),
    (
        make_query_request("join", f"{DETAIL_SQL}, {TICKETS}", operation="train"),
        "DENY",
        "AI_TRAINING_BLOCKED",
    ),
    (
        make_query_request("commented", f"SELECT 1 -- FROM {CUSTOMERS}"),
        "UNKNOWN",
        "TABLE_NOT_FOUND",
    ),
]


def collect_decisions(spark, requests, input_dir, rules=None):
    tables_df, columns_df, deployed_rules_df = (
        read_table(spark, input_dir, name)
        for name in ("governed_tables", "column_details", "deployed_rules")
    )
    rulebook = Rulebook.of(
        tables_df,
        columns_df,
        make_df(spark, rules, "deployed_rules") if rules else deployed_rules_df,
    )
    requests_df = make_df(spark, requests, "access_requests")
    decisions_df = decide(requests_df, rulebook, request.is_query(), ["request_id"])
    return {
        key: (r["decision"], r["reason_codes"])
        for key, r in index_by("request_id", collect_dicts(decisions_df)).items()
    }


def test_use_and_query_decisions_at_every_precedence_level(spark, example_dir):
    duplicated_requests = [access_request for access_request, *_ in CASES] * 2
    expected = {
        access_request["request_id"]: tuple(outcome)
        for access_request, *outcome in CASES
    }
    assert collect_decisions(spark, duplicated_requests, example_dir) == expected


def test_rule_order_and_duplicates_do_not_affect_decisions(spark, awkward_dir):
    requests = awkward.TABLES["access_requests"]
    rules = awkward.TABLES["deployed_rules"]
    duplicated_rules = rules[::-1] + [
        {**r, "rule_id": f"{r['rule_id']}-again"} for r in rules
    ]
    assert collect_decisions(
        spark, requests, awkward_dir, duplicated_rules
    ) == collect_decisions(spark, requests, awkward_dir)


def test_adding_deny_rules_never_relaxes_a_decision(spark, awkward_dir):
    requests = awkward.TABLES["access_requests"]
    stricter_rules = [
        *awkward.TABLES["deployed_rules"],
        make_rule("new-ban", awkward.ORDERS, "prohibited_use", {"uses": ["analytics"]}),
        make_transfer_rule("new-denial", CUSTOMERS, "deny", ["PARTNER_CRM"]),
    ]
    before = collect_decisions(spark, requests, awkward_dir)
    after = collect_decisions(spark, requests, awkward_dir, stricter_rules)
    assert {after[key][0] for key in before if before[key] != after[key]} == {"DENY"}


def test_filters_rules_by_column_and_returns_error_for_unknown_table(
    spark, example_with
):
    rules = [
        make_rule("mask-mail", CUSTOMERS, "column_masking", {"columns": ["EMAIL"]}),
        make_rule(
            "mask-name", CUSTOMERS, "column_masking", {"columns": ["CUSTOMER_NAME"]}
        ),
        make_rule("own-region", CUSTOMERS, "row_access", {"filter": "region"}),
    ]
    layer = DecisionLayer(spark, example_with(deployed_rules=rules))
    result = layer.rules(CUSTOMERS, ["email"]).first()
    assert [rule.rule_id for rule in result.validation_rules] == [
        "mask-mail",
        "own-region",
    ]
    assert (result.status, layer.context("a.b.c").first().status) == ("ok", "error")


def test_decision_layer_handles_single_requests(spark, example_with):
    recorded_response = make_response(
        1, {"data": {"decision_id": "ev-1", "decision": "deny"}}
    )
    layer = DecisionLayer(spark, example_with(recorded_responses=[recorded_response]))
    assert layer.discover(has_pii=True, min_sensitivity="restricted").count() == 1
    assert layer.context(" hub.main.customers").first().policy_summary.policy_count == 1
    assert [r.rule_id for r in layer.rules(CUSTOMERS).first().transfer_rules] == [
        "crm",
        "no-ads",
    ]
    assert (
        layer.column_meaning(CUSTOMERS, ["email"]).first().masking_type
        == "partial_mask"
    )
    assert layer.column_meaning("A.B.C").first().status == "error"
    assert (
        layer.authorize(CUSTOMERS, **make_export_fields("ADS_PLATFORM"))
        .first()
        .decision
        == "DENY"
    )
    assert layer.validate(DETAIL_SQL).first().required_controls
    assert layer.explain("ev-1").first().decision == "DENY"


def test_misspelled_field_raises_instead_of_using_default(spark, example_dir):
    with pytest.raises(TypeError, match="intended_usage"):
        DecisionLayer(spark, example_dir).authorize(
            CUSTOMERS, intended_usage="marketing"
        )


def test_offline_mode_reads_no_tables(spark):
    layer = DecisionLayer(spark, "/nowhere", offline=True)
    assert layer.validate("SELECT 1 -- email").first().decision == "CONDITIONAL"
