"""Request facts and the ordered decision steps that map them to a reason.

A set of facts is an integer bitmask with one bit per fact. Facts from multiple rules are merged
with a bitwise OR, so the aggregate has a fixed size regardless of the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import IntFlag, auto
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardstone.functions import verdicts
from wardstone.functions.text import ColumnOrName, first_match


class Fact(IntFlag):
    """Bit flags for the conditions that can affect a decision."""

    # Derived from the request itself.
    QUERY = auto()
    MARKETING = auto()
    EXPORT = auto()
    ROUTE_GIVEN = auto()
    # Derived from the catalog and rules.
    GOVERNED = auto()
    TRAINING_BANNED = auto()
    USE_PERMITTED = auto()
    USE_PROHIBITED = auto()
    TRANSFERS_LIMITED = auto()
    UNLISTED_ROUTES_DENIED = auto()
    ROUTE_DENIED = auto()
    ROUTE_CONDITIONAL = auto()
    NEEDS_APPROVAL = auto()
    NEEDS_ANONYMIZATION = auto()
    EXPOSING = auto()


NO_FACTS = Fact(0)


class DecisionStep(NamedTuple):
    """A reason that applies when all ``given`` flags and no ``unless`` flags are set."""

    reason: str
    given: Fact = NO_FACTS
    unless: Fact = NO_FACTS


# Evaluated in order; the first matching step determines the reason.
DECISION_STEPS = (
    DecisionStep(verdicts.TABLE_NOT_FOUND, unless=Fact.GOVERNED),
    DecisionStep(verdicts.AI_TRAINING_BLOCKED, Fact.TRAINING_BANNED),
    DecisionStep(
        verdicts.PII_FOR_MARKETING,
        Fact.QUERY | Fact.MARKETING | Fact.USE_PROHIBITED | Fact.EXPOSING,
    ),
    DecisionStep(verdicts.PROHIBITED_USE, Fact.USE_PROHIBITED),
    DecisionStep(verdicts.MASKING_REQUIRED, Fact.QUERY | Fact.EXPOSING),
    DecisionStep(verdicts.NO_RESTRICTED_COLUMNS, Fact.QUERY),
    # The remaining steps apply only to table authorization requests.
    DecisionStep(verdicts.CONTEXT_REQUIRED, Fact.EXPORT, unless=Fact.ROUTE_GIVEN),
    DecisionStep(verdicts.TRANSFER_DENIED, Fact.ROUTE_DENIED),
    DecisionStep(verdicts.TRANSFER_CONDITIONAL, Fact.ROUTE_CONDITIONAL),
    DecisionStep(verdicts.TRANSFER_DENIED, Fact.EXPORT | Fact.UNLISTED_ROUTES_DENIED),
    DecisionStep(verdicts.TRANSFER_DEFAULT, Fact.EXPORT | Fact.TRANSFERS_LIMITED),
    DecisionStep(verdicts.NO_MATCHING_RULE, unless=Fact.USE_PERMITTED),
    DecisionStep(verdicts.MASKING_REQUIRED, Fact.EXPOSING),
    DecisionStep(verdicts.PERMITTED_USE),
)


def encode_facts(conditions: Mapping[Fact, ColumnOrName]) -> Column:
    """Build a bitmask of the facts whose condition (a column or SQL expression) is true."""
    bits = (
        first_match([(condition, fact.value)], 0)
        for fact, condition in conditions.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@cache
def matches_facts(facts_col: str, required: Fact, excluded: Fact = NO_FACTS) -> Column:
    """Check whether ``facts_col`` has all ``required`` flags and no ``excluded`` flags set."""
    return expr(f"({facts_col} & {(required | excluded).value}) = {required.value}")


@cache
def reason(facts_col: str) -> Column:
    """Return the reason from the first decision step that matches ``facts_col``."""
    return first_match(
        (matches_facts(facts_col, step.given, step.unless), step.reason)
        for step in DECISION_STEPS
    )
