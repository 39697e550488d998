"""Strictly typed JSON accessors.

Rule settings, change sets and logged replies come from many producers, so a key may hold any
type. These accessors never coerce: they return null if a key is missing, null or of another type.
Paths use dot notation, such as ``data.decision``; an empty path refers to the root value.
"""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    encode,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from wardstone.functions.text import ColumnOrName, null_if_empty

# Spark stops parsing after the first value. An unguessable sentinel detects trailing content.
_END_MARKER = secrets.token_hex(12)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session.

    Otherwise such JSON fails to parse, and a rule with a duplicate key would not be enforced.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``; malformed JSON becomes null."""
    allow_repeated_keys(df.sparkSession)
    return df.withColumn(output_col, _parse_json(json_col))


@cache
def _parse_json(json_col: str) -> Column:
    """Parse JSON in a single-row generator so that filter pushdown cannot duplicate the parse."""
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_END_MARKER}"]')))

    def unwrap(value: Column) -> Column:
        is_complete = try_variant_get(value, "$[1]", "string") == _END_MARKER
        return when(is_complete, try_variant_get(value, "$[0]", "variant"))

    return explode(transform(array(wrapped), unwrap))


def _get(value: ColumnOrName, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def get_string(value: ColumnOrName, path: str = "") -> Column:
    """Return the JSON string at ``path``, which may be empty."""
    # Every JSON type casts to string, but only strings cast to binary.
    return _get(value, path, "binary").cast("string")


def first_non_empty_string(value: ColumnOrName, *paths: str) -> Column:
    """Return the first non-empty JSON string among ``paths``."""
    return coalesce(*(null_if_empty(get_string(value, path)) for path in paths))


def get_string_array(value: ColumnOrName, path: str) -> Column:
    """Return the array at ``path``, replacing non-string elements with null."""
    return _get(value, path, "array<binary>").cast("array<string>")


def get_boolean(value: ColumnOrName, path: str) -> Column:
    """Return the JSON boolean at ``path``."""
    is_boolean = schema_of_variant(_get(value, path, "variant")) == "BOOLEAN"
    return when(is_boolean, _get(value, path, "boolean"))


def get_array(value: ColumnOrName, path: str = "") -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return _get(value, path, "array<variant>")


def is_object(value: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON object. Never null."""
    return isnotnull(_get(value, path, "struct<>"))


def has_key(value: ColumnOrName, path: str) -> Column:
    """Check whether the key exists, even if its value is null. Never null."""
    return isnotnull(_get(value, path, "variant"))


def to_canonical_json(value: ColumnOrName) -> Column:
    """Serialize to ASCII JSON with sorted keys and a space after each separator.

    Equal values produce identical strings.
    """
    separator_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:])*+[,:])'
    spaced_json = regexp_replace(to_json(value), separator_pattern, "$1 ")
    tokens = regexp_extract_all(
        spaced_json, lit(r"\\u\w{4}|\\.|[ -\[\]-~]+|[^ -~]+"), 0
    )

    def escape_token(token: Column) -> Column:
        code_units = lower(F.hex(encode(token, "UTF-16BE")))
        return (
            when(token.startswith("\\u"), lower(token))
            .when(token.rlike("^[ -~]"), token)
            .otherwise(regexp_replace(code_units, "(.{4})", r"\\u$1"))
        )

    return array_join(transform(tokens, escape_token), "")
