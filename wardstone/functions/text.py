"""Column helpers for cleaning, concatenating and recoding text values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    nullif,
    size,
    sort_array,
    try_element_at,
    upper,
)

ColumnOrName = Column | str

TRIM_CHARS = " \t\r\n"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(TRIM_CHARS))


def normalize_identifier(text: ColumnOrName) -> Column:
    """Trim and uppercase a table, column or role name to match the catalogue."""
    return upper(trim_whitespace(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


@cache
def is_one_of(column_name: str, *values: str) -> Column:
    """Check whether the named column equals one of the given values."""
    return col(column_name).isin(*values)


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def empty_array_if_null(values: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())


def is_null_or_empty_array(values: ColumnOrName) -> Column:
    """Check whether the array is null or empty. An array containing only nulls is not empty."""
    return size(empty_array_if_null(values)) == 0


def sorted_distinct(values: ColumnOrName) -> Column:
    """Return the sorted, distinct, non-null elements, or an empty array for null input."""
    return sort_array(array_except(empty_array_if_null(values), array(lit(None))))


def join_with_commas(values: ColumnOrName) -> Column:
    """Join the non-null array elements with commas. A null array yields an empty string."""
    return concat_ws(",", values)


def recode(
    value: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a value in a static mapping. Return ``default`` for null or unmapped values."""
    # One JSON literal is much faster to send to the JVM than one per entry. Spark constant-folds it.
    value_type = {str: "string", bool: "boolean", int: "int"}[
        type(next(iter(mapping.values())))
    ]
    lookup_map = from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    mapped_value = try_element_at(lookup_map, value)
    return mapped_value if default is None else coalesce(mapped_value, lit(default))


def first_match(
    cases: Iterable[tuple[ColumnOrName, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition (a Column or SQL string) is true."""
    case_expr = F
    for condition, value in cases:
        case_expr = case_expr.when(
            expr(condition) if isinstance(condition, str) else condition, value
        )
    return case_expr.otherwise(default)


def all_matches(checks: Mapping[str, ColumnOrName]) -> Column:
    """Return the names of all checks whose condition (a Column or SQL string) is true."""
    matches = (first_match([(condition, name)]) for name, condition in checks.items())
    return array_compact(array(*matches))
