"""The four decision types, their reason codes and the user-facing messages for each reason.

Functions without arguments read the ``decision`` and ``reason_codes`` columns of evaluated requests.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, when

from wardstone.functions.text import ColumnOrName, null_if_empty, recode

ALLOW = "ALLOW"
CONDITIONAL = "CONDITIONAL"
DENY = "DENY"
UNKNOWN = "UNKNOWN"

# Values of the reason_codes column. Codes that apply together are comma-separated.
TABLE_NOT_FOUND = "TABLE_NOT_FOUND"
CONTEXT_REQUIRED = "CONTEXT_REQUIRED"
NO_MATCHING_RULE = "NO_MATCHING_RULE"
NO_OFFLINE_ANSWER = ""
AI_TRAINING_BLOCKED = "AI_TRAINING_BLOCKED"
PROHIBITED_USE = "PROHIBITED_USE"
PII_FOR_MARKETING = "PROHIBITED_USE,PII_SELECTED_FOR_MARKETING"
TRANSFER_DENIED = "TRANSFER_DENIED"
TRANSFER_CONDITIONAL = "TRANSFER_CONDITIONAL"
TRANSFER_DEFAULT = "TRANSFER_DEFAULT"
MASKING_REQUIRED = "PII_MINIMIZATION_REQUIRED,MASKING_REQUIRED"
PERMITTED_USE = "PERMITTED_USE"
NO_RESTRICTED_COLUMNS = "NO_RESTRICTED_COLUMNS_SELECTED"

PROCEED = "Proceed and record the evidence ID with the workflow."


class Verdict(NamedTuple):
    """The decision for a reason code and the messages shown to the requesting user or agent."""

    decision: str
    rationale: str
    next_step: str
    controls: str = ""
    obligations: str = ""


_KEEP_TRANSFER_RECORD = (
    "Keep the destination, both jurisdictions and the evidence id on record."
)

VERDICTS = {
    TABLE_NOT_FOUND: Verdict(
        UNKNOWN,
        "The request names no governed table.",
        "Give the table's full name, or have the table added to the catalogue.",
    ),
    CONTEXT_REQUIRED: Verdict(
        UNKNOWN,
        "An export can't be judged without its whole route.",
        "Ask again with the destination system and both jurisdictions.",
    ),
    NO_MATCHING_RULE: Verdict(
        UNKNOWN,
        "No rule on the table covers this purpose.",
        "Ask the table's owner for a ruling on this purpose.",
    ),
    NO_OFFLINE_ANSWER: Verdict(
        UNKNOWN,
        "Offline mode has no answer for this request.",
        "Ask again where the deployed rules are available.",
    ),
    AI_TRAINING_BLOCKED: Verdict(
        DENY,
        "The data may not be used to train models.",
        "Train on a data set that is cleared for it.",
    ),
    PROHIBITED_USE: Verdict(
        DENY,
        "A rule on the table prohibits this purpose.",
        "Stop, or use data whose rules permit this purpose.",
    ),
    PII_FOR_MARKETING: Verdict(
        DENY,
        "The statement selects personal data for a prohibited marketing purpose.",
        "Do not run the statement. Build the audience from data cleared for marketing.",
    ),
    TRANSFER_DENIED: Verdict(
        DENY,
        "A transfer rule forbids this route.",
        "Do not send the data. Choose a route that the transfer rules accept.",
    ),
    TRANSFER_CONDITIONAL: Verdict(
        CONDITIONAL,
        "A transfer rule accepts this route under conditions.",
        "Meet the required controls, then export.",
        "Send the data over the requested route only.",
        _KEEP_TRANSFER_RECORD,
    ),
    TRANSFER_DEFAULT: Verdict(
        CONDITIONAL,
        "The table's transfers are restricted and no rule covers this route.",
        "Have the route reviewed before exporting.",
        "Get the owner's approval for the unlisted route.",
        _KEEP_TRANSFER_RECORD,
    ),
    MASKING_REQUIRED: Verdict(
        CONDITIONAL,
        "The request reaches columns that are masked for this role.",
        "Leave the masked columns out, or read them from the masked table.",
        "Use as few personal columns as possible and mask those that remain.",
        "Keep the evidence id with everything derived from the data.",
    ),
    PERMITTED_USE: Verdict(ALLOW, "A rule on the table permits this purpose.", PROCEED),
    NO_RESTRICTED_COLUMNS: Verdict(
        ALLOW, "The statement selects no masked column.", PROCEED
    ),
}


@cache
def _lookup_verdict_field(field: str, reason_col: str = "reason_codes") -> Column:
    return recode(reason_col, {code: getattr(v, field) for code, v in VERDICTS.items()})


def decision(reason_col: str = "reason_codes") -> Column:
    """Return the decision for the reason code."""
    return _lookup_verdict_field("decision", reason_col)


def rationale(reason_col: str = "reason_codes") -> Column:
    """Return a one-sentence explanation of the decision."""
    return _lookup_verdict_field("rationale", reason_col)


def next_step() -> Column:
    """Return the recommended next action for the caller. The result is never empty."""
    return _lookup_verdict_field("next_step")


def obligations() -> Column:
    """Return the decision's record-keeping obligations, or an empty string if there are none."""
    return _lookup_verdict_field("obligations")


@cache
def lookup_status() -> Column:
    """Return ``error`` if the request references no governed table, otherwise ``ok``."""
    return when(col("reason_codes") == TABLE_NOT_FOUND, "error").otherwise("ok")


@cache
def transfer_conditions() -> Column:
    """Return the transfer requirements for ``TRANSFER_CONDITIONAL``, otherwise an empty string."""
    requirements = concat_ws(
        " ",
        when(col("requires_approval"), "Approval required."),
        when(col("requires_anonymization"), "Anonymization required before transfer."),
    )
    return when(col("reason_codes") == TRANSFER_CONDITIONAL, requirements).otherwise("")


@cache
def required_controls() -> Column:
    """Return the prerequisite controls, non-empty if and only if the decision is conditional."""
    return coalesce(
        null_if_empty(transfer_conditions()), _lookup_verdict_field("controls")
    )


def evidence_id(*request_key: ColumnOrName) -> Column:
    """Build a deterministic ID for a request's decision.

    The ID embeds the full request key, so it cannot collide at any scale, and a checksum of the
    reason code, so it is stable across reruns unless the rules produce a different result.
    """
    return concat_ws("-", _evidence_prefix(), *request_key)


@cache
def _evidence_prefix() -> Column:
    prefixes = {
        code: f"ev-{sha256(code.encode()).hexdigest()[:8]}" for code in VERDICTS
    }
    return recode("reason_codes", prefixes)
