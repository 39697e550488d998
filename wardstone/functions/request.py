"""Column expressions that normalize request fields for matching against rules."""

from __future__ import annotations

from enum import IntEnum
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    equal_null,
    isnotnull,
    lit,
    lower,
    octet_length,
    transform,
    when,
)

from wardstone.functions.text import (
    ColumnOrName,
    is_null_or_empty_array,
    normalize_identifier,
    null_if_empty,
)

# Schema of the decision input columns. Any of them may be null or omitted.
REQUEST_FIELDS = {
    "table_name": "string",
    "column_names": "array<string>",
    "sql_text": "string",
    "operation": "string",
    "intended_use": "string",
    "actor_role": "string",
    "destination": "struct<system: string, jurisdiction: string>",
    "consumer_jurisdiction": "string",
}

# The two request kinds that produce a decision.
AUTHORIZATION = "authorization"
QUERY = "query"

# Groups of intended uses that are treated as equivalent.
MARKETING_USES = ("marketing", "advertising", "personalization")
TRAINING_USES = ("ml_training", "training", "train")


class Topic(IntEnum):
    """The scope of a rule. Rules and requests are joined on table, topic and subject.

    The subject is the intended use, route or column name, or an empty string for other topics.
    """

    TABLE = 0
    USE = 1
    TRAINING = 2
    ROUTE = 3
    ALL_COLUMNS = 4
    COLUMN = 5


@cache
def table() -> Column:
    """Return the normalized name of the requested table."""
    return normalize_identifier("table_name")


@cache
def requester_role() -> Column:
    """Return the requester's normalized role."""
    return normalize_identifier("actor_role")


@cache
def columns() -> Column:
    """Return the normalized names of the explicitly requested columns."""
    return transform("column_names", normalize_identifier)


@cache
def requests_all_columns() -> Column:
    """Check whether the request lists no columns, which implies all columns."""
    return is_null_or_empty_array("column_names")


@cache
def operation() -> Column:
    """Return the operation, defaulting to ``read``."""
    return coalesce(null_if_empty("operation"), lit("read"))


@cache
def intended_use() -> Column:
    """Return the intended use, defaulting to ``analytics``."""
    return coalesce(null_if_empty("intended_use"), lit("analytics"))


@cache
def use() -> Column:
    """Return the intended use in lowercase."""
    return lower(intended_use())


@cache
def operation_is(name: str) -> Column:
    """Check whether the lowercased operation equals ``name``. Never null."""
    return lower(operation()) == name


@cache
def is_training() -> Column:
    """Check whether the operation or intended use indicates model training. Never null."""
    return operation_is("train") | use().isin(*TRAINING_USES)


@cache
def is_marketing() -> Column:
    """Check whether the intended use is in ``MARKETING_USES``. Never null."""
    return use().isin(*MARKETING_USES)


@cache
def is_query() -> Column:
    """Check whether ``kind`` marks the request for SQL validation. Never null."""
    return equal_null("kind", lit(QUERY))


def route_key(
    system: ColumnOrName, jurisdiction: ColumnOrName, consumer: ColumnOrName
) -> Column:
    """Build a composite route key. Lengths prevent collisions if a part contains the separator."""
    lengths = (octet_length(system), octet_length(jurisdiction))
    return concat_ws("|", system, jurisdiction, consumer, *lengths)


def route(
    system: ColumnOrName, jurisdiction: ColumnOrName, consumer: ColumnOrName
) -> Column:
    """Build a lowercase route key from the destination and consumer jurisdiction.

    The key is null if any part is null or empty.
    """
    parts = (system, jurisdiction, consumer)
    is_complete = isnotnull(concat(*map(null_if_empty, parts)))
    return when(is_complete, route_key(*map(lower, parts)))


@cache
def export_route() -> Column:
    """Return an export's route key, or null for other operations or incomplete context."""
    requested_route = route(
        "destination.system", "destination.jurisdiction", "consumer_jurisdiction"
    )
    return when(operation_is("export"), requested_route)


@cache
def subjects() -> Column:
    """Return the request's subjects indexed by ``Topic`` through ``ROUTE``, null where absent."""
    return array(lit(""), use(), when(is_training(), ""), export_route())
