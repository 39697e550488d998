"""Extract fields from an external decision service's logged replies, whose schemas vary.

``data.decision`` is a string label in some replies and an object in others, and most fields have
fallbacks. All functions read the parsed body from the variant column ``reply``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    transform,
    upper,
    when,
)

from wardstone.functions import json_values as js
from wardstone.functions.text import (
    join_with_commas,
    empty_array_if_null,
    trim_whitespace,
)
from wardstone.functions.verdicts import UNKNOWN

REPLY = "reply"


def text(*paths: str) -> Column:
    """Return the first non-empty string among ``paths``."""
    return js.first_non_empty_string(REPLY, *paths)


def string(path: str) -> Column:
    """Return the string at ``path``, even if it is empty."""
    return js.get_string(REPLY, path)


@cache
def has_decision_object() -> Column:
    """Check whether the decision is an object rather than a label."""
    return js.is_object(REPLY, "data.decision")


def _select_by_decision_shape(nested: Column, flat: Column) -> Column:
    return when(has_decision_object(), nested).otherwise(flat)


@cache
def decision_label() -> Column:
    """Return the uppercased decision. A decision object never falls back to outer fields."""
    nested = text("data.decision.decision", "data.decision.overall_decision")
    flat = text("data.decision", "data.overall_decision")
    return upper(coalesce(_select_by_decision_shape(nested, flat), lit(UNKNOWN)))


@cache
def raw_decision_label() -> Column:
    """Return the first decision label found, without normalizing it."""
    label = text(
        "data.decision",
        "data.decision.decision",
        "data.decision.overall_decision",
        "data.overall_decision",
    )
    return coalesce(label, lit(UNKNOWN))


@cache
def reason_codes() -> Column:
    """Return the reason codes as a comma-separated string, preserving order."""
    nested = js.get_string_array(REPLY, "data.decision.reason_codes")
    return join_with_commas(
        _select_by_decision_shape(
            nested, js.get_string_array(REPLY, "data.reason_codes")
        )
    )


@cache
def rationale() -> Column:
    """Return the rationale, falling back to the summary and then to an empty string."""
    decision_rationale = _select_by_decision_shape(
        text("data.decision.rationale"), text("data.rationale")
    )
    return coalesce(decision_rationale, text("data.summary"), lit(""))


@cache
def gate_evidence_id() -> Column:
    """Return the release gate's evidence ID, preferring the validation ID to the decision ID."""
    return text("data.validation_id", "data.decision_id", "request_id")


@cache
def workflow_evidence_id() -> Column:
    """Return the exception workflow's evidence ID, preferring decision ID to validation ID."""
    return text("data.decision_id", "data.validation_id", "request_id")


@cache
def validation_id() -> Column:
    """Return the query validation ID, which some replies nest under the agent action."""
    return text("data.validation_id", "data.agent_action.validation_id")


@cache
def first_table() -> Column:
    """Return the first table the statement reads, falling back to the requested table."""
    tables_accessed = js.get_string_array(REPLY, "data.tables_accessed")
    return coalesce(get(tables_accessed, 0), string("data.table_name"))


@cache
def advice() -> Column:
    """Return the service's recommended next step for the agent, or an empty string."""
    keys = ("message", "safe_next_step", "suggested_next_tool")
    return coalesce(text(*(f"data.agent_action.{key}" for key in keys)), lit(""))


def control_entries(key: str) -> Column:
    """Return the trimmed entries of ``data.<key>``, which may be a single string or an array.

    Objects and arrays are serialized as canonical JSON; numbers, booleans and nulls become null.
    """

    def to_string(entry: Column) -> Column:
        is_structured = js.is_object(entry) | isnotnull(js.get_array(entry))
        return coalesce(
            trim_whitespace(js.get_string(entry)),
            when(is_structured, js.to_canonical_json(entry)),
        )

    entries = transform(js.get_array(REPLY, f"data.{key}"), to_string)
    return coalesce(entries, array(trim_whitespace(string(f"data.{key}"))))


def merge_controls(*arrays: Column | str) -> Column:
    """Concatenate and deduplicate arrays in first-seen order, dropping nulls and empty strings."""
    return array_except(concat(*arrays), array(lit(""), lit(None)))


@cache
def findings() -> Column:
    """Return the query validation findings, keeping only JSON objects."""
    entries = empty_array_if_null(js.get_array(REPLY, "data.sql_findings"))
    return F.filter(entries, lambda finding: js.is_object(finding))
