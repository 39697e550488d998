"""Tests for the data shuffled and broadcast when explaining and logging decisions."""

import re

from pyspark.sql.functions import lit

from tests.example import (
    CUSTOMERS,
    TABLES,
    make_column,
    make_query_request,
    make_rule,
    table,
    make_use_request,
)
from tests.support import index_by, collect_dicts, make_df
from wardstone.operators import decide
from wardstone.operators.joins import lookup
from wardstone.plans.audit.jobs import decision_explanations
from wardstone.plans.inputs import build_explaining_decider


def test_explanations_are_deduplicated_across_tables_and_retries(spark, example_with):
    table_names = ("A.B.ONE", "A.B.TWO")
    usage_rules = [
        make_rule(n, n, "permitted_use", {"uses": ["analytics"]}, instruction_id="i")
        for n in table_names
    ]
    input_dir = example_with(
        governed_tables=[table(name) for name in table_names],
        column_details=[make_column(name, "EMAIL", "hash") for name in table_names],
        deployed_rules=[*usage_rules, make_rule("i", table_names[0], "instruction")],
        access_requests=[
            make_query_request(
                "q", "SELECT email FROM A.B.ONE JOIN A.B.TWO USING (email)"
            )
        ]
        * 3,
    )
    explanation = index_by(
        "request_id", collect_dicts(decision_explanations(spark, input_dir))
    )["q"]
    assert (explanation["rules_evaluated"], explanation["rule_ids"]) == (
        2,
        "A.B.ONE,A.B.TWO",
    )
    assert explanation["columns_to_mask"] == "A.B.ONE.EMAIL,A.B.TWO.EMAIL"
    assert explanation["instructions"] == '[{"id":"i","policy_id":"house-rules"}]'


def test_unmasked_columns_are_filtered_out_before_join(
    spark, example_with, monkeypatch
):
    join_inputs = []
    unmasked_columns = [f"CLEAR_{n}" for n in range(200)]
    column_details = TABLES["column_details"] + [
        make_column(CUSTOMERS, name) for name in unmasked_columns
    ]
    explain = build_explaining_decider(
        spark, example_with(column_details=column_details)
    )
    monkeypatch.setattr(
        decide, "lookup", lambda df, *args: join_inputs.append(df) or lookup(df, *args)
    )
    requests_df = make_df(
        spark,
        [make_use_request("a", column_names=[*unmasked_columns, " email"])],
        "access_requests",
    )
    (row,) = explain(requests_df, by_sql=lit(False), keep=["request_id"]).collect()
    assert row.explanation.columns_to_mask == [f"{CUSTOMERS}.EMAIL"]
    assert sorted(row["_subject"] for row in join_inputs[0].collect()) == [
        "",
        "EMAIL",
        "analytics",
    ]
