"""Serialize decisions as the full JSON replies that a decision service would return.

The replies use the schema that ``operators.replies`` parses, so anything that consumes a reply log
also works on the decisions produced here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, split, struct, to_json, when

from wardstone.functions import request, verdicts
from wardstone.functions.routing import route_decision
from wardstone.functions.text import ColumnOrName, empty_array_if_null
from wardstone.operators import catalog, query_log
from wardstone.operators.decide import validate, with_request_fields
from wardstone.operators.explanations import SCORES, decide_and_explain, sentences
from wardstone.operators.joins import join_by_request, union_by_name
from wardstone.operators.replies import AUTHORIZE_TOOL, VALIDATE_TOOL
from wardstone.operators.rulebook import TABLE, Rulebook
from wardstone.operators.snapshots import Snapshot
from wardstone.sources.store import stage


def build_authorization_replies(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build one reply per request, with conditions, obligations, instructions and a rule trace."""
    context = {
        "table_name": request.table(),
        "operation": request.operation(),
        "intended_use": request.intended_use(),
        "columns": col("column_names"),
    }
    request_cols = (*context, "actor_role", "destination", "consumer_jurisdiction")
    normalized = requests.withColumns(context)
    decisions = decide_and_explain(
        normalized, snapshot, lit(False), keep=["request_id"], carry=request_cols
    )
    flattened = decisions.select("*", "explanation.*")
    denial_reason = when(
        col("decision") == verdicts.DENY, verdicts.rationale()
    ).otherwise("")
    data = _build_struct(
        *request_cols,
        "decision",
        "rationale",
        "conditions",
        "columns_to_mask",
        "obligations",
        decision_id=verdicts.evidence_id("request_id"),
        reason_codes=split("reason_codes", ","),
        matched_instructions=col("instructions"),
        prohibitions=sentences(denial_reason),
        trace=_build_struct(
            "rules_evaluated", *SCORES, rules_by_precedence=col("rule_ids")
        ),
        agent_action=_build_struct(
            type=route_decision("use_action"), message=verdicts.next_step()
        ),
    )
    return _build_replies(
        flattened, snapshot, AUTHORIZE_TOOL, verdicts.lookup_status(), data
    )


def build_validation_replies(queries: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build one reply per SQL statement, with the tables and columns accessed and any findings."""
    validated = stage(
        validate(queries, snapshot.rulebook, ["request_id"]).drop("first_table")
    )
    context = {
        "sql": col("sql_text"),
        "operation": request.operation(),
        "intended_use": request.intended_use(),
    }
    request_cols = (*context, "actor_role")
    decisions = with_request_fields(
        validated, queries.withColumns(context), *request_cols
    )
    audits = _aggregate_audits(queries, validated, snapshot.rulebook)
    data = _build_struct(
        *request_cols,
        validation_id=verdicts.evidence_id("request_id"),
        **{
            name: empty_array_if_null(name)
            for name in audits.drop("request_id").columns
        },
        decision=_build_struct(
            "decision",
            reason_codes=split("reason_codes", ","),
            rationale=verdicts.rationale(),
        ),
        agent_action=_build_struct(
            type=route_decision("query_action"),
            message=verdicts.next_step(),
            rewrite_required=col("decision") == verdicts.CONDITIONAL,
            can_execute_query=col("decision") == verdicts.ALLOW,
        ),
    )
    with_audits = join_by_request(decisions, audits, "left")
    return _build_replies(
        with_audits, snapshot, VALIDATE_TOOL, route_decision("query_status"), data
    )


def _aggregate_audits(
    queries: DataFrame, validated: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Aggregate the SQL log audits into the array fields of each statement's reply."""
    governed = catalog.governed_columns(rulebook.columns, rulebook.tables)
    columns = catalog.with_column_defaults(governed).select(
        *query_log.MASK_FIELDS,
        "is_pii",
        col("effective_sensitivity").alias("sensitivity"),
    )
    column_access = stage(query_log.column_access(queries, columns, ["request_id"]))
    audit_dfs = [
        query_log.extract_table_usage(queries, rulebook.tables).selectExpr(
            "request_id", f"(table_no, {TABLE}) AS named"
        ),
        column_access.selectExpr(
            "request_id",
            "column_name",
            f"if(is_selected, ({TABLE}, column_name, is_pii, sensitivity, masking_type), NULL)"
            " AS selected",
        ),
        query_log.build_findings(validated, column_access).selectExpr(
            "request_id",
            "(code, nullif(subject, '') AS column, severity, message) AS finding",
        ),
    ]
    agg_exprs = (
        f"sort_array(collect_list(named)).{TABLE} AS tables_accessed",
        "sort_array(collect_set(column_name)) AS extracted_columns",
        "sort_array(collect_list(selected)) AS columns_accessed",
        "sort_array(collect_list(finding)) AS sql_findings",
    )
    return union_by_name(audit_dfs).groupBy("request_id").agg(*map(expr, agg_exprs))


def _build_replies(
    decisions: DataFrame,
    snapshot: Snapshot,
    tool_name: str,
    status: Column,
    data: Column,
) -> DataFrame:
    body = to_json(
        _build_struct("request_id", **snapshot.stamp(), status=status, data=data)
    )
    return decisions.select(
        "request_id", lit(tool_name).alias("tool_name"), "decision", body.alias("body")
    )


def _build_struct(*columns: ColumnOrName, **fields: Column) -> Column:
    return struct(*columns, *(value.alias(name) for name, value in fields.items()))
