"""Edge-case tests for column expressions."""

import hashlib
import json
import random
import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sort_array, struct

from tests.support import evaluate, make_df
from wardstone.functions import json_values as js
from wardstone.functions import sql_text
from wardstone.functions.text import (
    normalize_identifier,
    join_with_commas,
    sorted_distinct,
)

# Each example is a batch of values, to amortize the fixed overhead of a Spark job.
few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_on_json(spark, expression, json_strings):
    df = make_df(spark, ({"text": text} for text in json_strings), "text string")
    return [
        value
        for (value,) in js.with_parsed_json(df, "doc", "text")
        .select(expression)
        .collect()
    ]


def test_normalize_identifier_trims_only_ascii_whitespace(spark):
    names = [" hub.main.t\t\r\n", "\u00a0t", "", None]
    assert evaluate(spark, normalize_identifier("value"), names) == [
        "HUB.MAIN.T",
        "\u00a0T",
        "",
        None,
    ]


def test_sorted_distinct_orders_by_code_point_and_skips_nulls(spark):
    arrays = [["b", None, "🙂", "\uffee", "B", "b"], [], None]
    actual = evaluate(
        spark, join_with_commas(sorted_distinct("value")), arrays, "array<string>"
    )
    assert actual == ["B,b,\uffee,🙂", "", ""]


def test_json_accessors_do_not_coerce_types(spark):
    values = ['"x"', '""', '"true"', "true", "1", "null", "[]", '["a", 1]', "{}"]
    json_strings = [f'{{"k": {value}}}' for value in values] + ["{}"]
    accessors = (
        js.get_string,
        js.get_boolean,
        js.get_string_array,
        js.is_object,
        js.has_key,
    )
    actual = evaluate_on_json(
        spark, struct(*(accessor("doc", "k") for accessor in accessors)), json_strings
    )
    assert [tuple(row) for row in actual] == [
        ("x", None, None, False, True),
        ("", None, None, False, True),
        ("true", None, None, False, True),
        (None, True, None, False, True),
        (None, None, None, False, True),
        (None, None, None, False, True),
        (None, None, [], False, True),
        (None, None, ["a", None], False, True),
        (None, None, None, True, True),
        (None, None, None, False, False),
    ]


def test_malformed_json_is_rejected(spark):
    # Intentionally malformed, except for the last value.
    json_strings = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{},{}",
        '{},"end"] junk',
        " {}\n",
    ]
    assert evaluate_on_json(spark, js.is_object("doc"), json_strings) == [False] * 7 + [
        True
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.text(),
    lambda children: st.lists(children)
    | st.dictionaries(st.text('abé",:\\ '), children),
    max_leaves=6,
)


@few_examples
@given(st.lists(st.lists(JSON_VALUES, max_size=3), min_size=20, max_size=20))
def test_canonical_json_matches_json_dumps(spark, values):
    values = [*values, {"z": 'a\\"b, c:\\u00e9', "é": ["🙂\x1f\x7f", {}]}]
    actual = evaluate_on_json(
        spark, js.to_canonical_json("doc"), map(json.dumps, values)
    )
    assert actual == [json.dumps(value, sort_keys=True) for value in values]


def reference_sql_scan(sql):
    """Scan SQL in pure Python and return (tables, referenced names, selected names, has_star)."""
    stripped_sql, pos = "", 0
    while pos < len(sql):
        for open_delim, close_delim in (("'", "'"), ("--", "\n"), ("/*", "*/")):
            if sql.startswith(open_delim, pos):
                end = sql.find(close_delim, pos + len(open_delim))
                stripped_sql = stripped_sql + " "
                pos = len(sql) if end < 0 else end + len(close_delim)
                break
        else:
            stripped_sql = stripped_sql + sql[pos].strip('"')
            pos = pos + 1
    tables = []
    referenced = set()
    selected = set()
    has_star = False
    clause = None
    prev_token = ""
    for word, symbol in re.findall(r"([A-Za-z0-9_.]+)|(\S)", stripped_sql):
        token = word.upper()
        has_star |= symbol == "*" and (
            prev_token in ("SELECT", "DISTINCT", ",") or prev_token.endswith(".")
        )
        if name := token.rpartition(".")[2]:
            referenced.add(name)
            if clause == "SELECT":
                selected.add(name)
        if token.count(".") >= 2:
            tables.append(token)
        clause = token if token in ("SELECT", "FROM") else clause
        prev_token = token or symbol
    return tables, sorted(referenced), sorted(selected), has_star


def test_sql_scan_matches_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [*"'\"-/*,.()\nßı_1", " ", " ", " ", "--", "/*", "*/"]
    fragments += ["select ", " FROM", "Distinct", "a.b.c"]
    statements = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)
    ]
    statements.append(
        "select /*" + "x" * 200_000 + "*/ '" + "y" * 200_000 + "', z from a.b.c"
    )
    normalized_sql = sql_text.normalize_sql("value")
    scan_expr = struct(
        sql_text.extract_table_references(normalized_sql),
        sort_array(sql_text.extract_referenced_names(normalized_sql)),
        sort_array(sql_text.extract_selected_names(normalized_sql)),
        sql_text.has_star(normalized_sql),
    )
    for sql, actual in zip(statements, evaluate(spark, scan_expr, statements)):
        assert tuple(actual) == reference_sql_scan(sql), sql
