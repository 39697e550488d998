"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


def words(text: Column) -> Column:
    """Split text into words, preserving order. Null text yields an empty array."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """Split text on each whitespace character. Consecutive delimiters yield empty strings."""
    # A regex costs more than the split itself, so use it only for the few texts that need it.
    needs_regex = reduce(or_, (text.contains(char) for char in "\t\v\f\r"))
    normalized = when(needs_regex, regexp_replace(text, r"[\x09-\x0D]", " ")).otherwise(
        replace(coalesce(text, lit("")), lit("\n"), lit(" "))
    )
    return split(normalized, " ")


def has_word(text: Column) -> Column:
    """Check whether the text contains a word, without decoding all of it as a regex would."""
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def int_array_literal(values: Iterable[int], element_type: str = "long") -> Column:
    """Build a constant integer array from one string literal, so large arrays plan quickly."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise inline the expression into each lambda and evaluate it per element.
    """
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def slices_outside_spans(value: Column, spans: Column) -> Column:
    """Return the slices of a string or binary value before, between and after ``spans``.

    Spans have ``start`` and ``end`` fields and may be unsorted. Overlapping or adjacent spans are
    merged.
    """

    def extract_gaps(bounds: Column) -> Column:
        last_index = size(bounds) - 1
        gaps = F.filter(
            bounds, lambda gap, i: (gap.end > gap.start) | (i == 0) | (i == last_index)
        )
        return transform(
            gaps, lambda gap: value.substr(gap.start + 1, gap.end - gap.start)
        )

    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(sort_array(spans["start"]), array(length(value)))
    return let(arrays_zip(starts.alias("start"), ends.alias("end")), extract_gaps)


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))
