"""Map decisions to outcomes for each downstream consumer.

Consumers intentionally handle undecided requests differently: the gate and the workflow escalate
to human review, the SQL agent falls back to a safe query, the indexer and the tool guard fail
closed, and the tool preflight fails open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, when

from wardstone.functions.text import ColumnOrName, as_column, recode
from wardstone.functions.verdicts import ALLOW, CONDITIONAL, DENY, PROCEED, UNKNOWN

# Labels that external decision services use for each decision.
SYNONYMS = {
    ALLOW: ("ALLOW", "APPROVE", "APPROVED"),
    CONDITIONAL: ("CONDITIONAL", "REVIEW", "WARN", "WARNING"),
    DENY: ("DENY", "BLOCK", "BLOCKED", "REJECT"),
}

# Each consumer's outcome for ALLOW, CONDITIONAL, DENY and anything else.
ROUTES = {
    "gate": ("pass", "needs_controls", "fail", "needs_review"),
    "workflow_status": (
        "ready_without_exception",
        "pending_human_review",
        "blocked_by_policy",
        "needs_policy_review",
    ),
    "agent_route": ("approve", "revise", "block", "revise"),
    "guard_status": ("approved", "revised", "blocked", "revised"),
    "ingestion_gate": (
        "index",
        "prepare_controls_first",
        "do_not_index",
        "do_not_index",
    ),
    "tool_outcome": ("execute", "defer_for_controls", "block", "block"),
    "invoke_tool": (True, True, False, True),
    "use_action": ("proceed", "proceed_with_controls", "block", "ask_for_more_context"),
    "query_action": ("proceed", "revise_query", "block", "ask_for_more_context"),
    "query_status": ("ok", "warning", "ok", "error"),
    "standard_note": (
        f"No exception required. {PROCEED}",
        "Human review is required before the workflow can resume.",
        "Do not resume this workflow. Change the request or deployed policy before retrying.",
        "Route this request to the policy owner for review.",
    ),
}


def route_decision(consumer: str, decision: ColumnOrName = "decision") -> Column:
    """Map the decision to the given consumer's outcome in ``ROUTES``."""
    *outcomes, default_outcome = ROUTES[consumer]
    return recode(
        decision, dict(zip((ALLOW, CONDITIONAL, DENY), outcomes)), default_outcome
    )


def normalize_decision(label: ColumnOrName) -> Column:
    """Map an uppercase label to its canonical decision."""
    decision_by_label = {
        synonym: decision
        for decision, synonyms in SYNONYMS.items()
        for synonym in synonyms
    }
    return recode(label, decision_by_label, UNKNOWN)


def gate_action(decision: ColumnOrName, advice: ColumnOrName) -> Column:
    """Return the gate's next step: ``PROCEED`` if allowed, otherwise the service's advice."""
    return when(as_column(decision) == ALLOW, PROCEED).otherwise(as_column(advice))


def reviewer_note(decision: ColumnOrName, advice: ColumnOrName) -> Column:
    """Return the exception packet note: the advice if actionable, otherwise a standard note."""
    advice = as_column(advice)
    is_actionable = (as_column(decision) != ALLOW) & ~advice.isin("", "explain_why")
    return when(is_actionable, advice).otherwise(
        route_decision("standard_note", decision)
    )


def classify_drift(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Classify decision drift as same, stricter, looser, or unclear if one side is undecided."""
    strictness = {ALLOW: 1, CONDITIONAL: 2, DENY: 3}
    delta = recode(after, strictness) - recode(before, strictness)
    return (
        when(equal_null(before, after), "same")
        .when(delta > 0, "stricter")
        .when(delta < 0, "looser")
        .otherwise("unclear")
    )
