"""Test PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    document,
    documents,
    make_documents,
    generate_text,
)
from wardstone.llm.pii.examples import generate_synthetic_examples
from wardstone.llm.pii.model import SpanModel, fit_span_model
from wardstone.llm.pii.patterns import (
    PREFILTER_PATTERN,
    find_loose_spans,
    find_strict_spans,
)
from wardstone.llm.pii.redaction import detect_pii, redact

FRAGMENTS = [
    *"@._+-() a1\n",
    *("256", "0255", "1.2.3.4", "b.c", "4111111111111111", "+49 30 ", " at ", " dot "),
]


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 9 <= len(digits) <= 15,
    }
    return [
        (pii_type, *match.span())
        for pii_type, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[pii_type](match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def background(spark):
    return documents(
        spark, make_documents(*(generate_text(seed, 80) for seed in range(20)))
    )


@pytest.fixture(scope="module")
def model(spark, background, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    fit_span_model(generate_synthetic_examples(background)).save(spark, path)
    return SpanModel.load(spark, path)


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert list(find_strict_spans(text)) == reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_strict_spans(text),
        *find_loose_spans(text),
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a-", "a@", "+1 ", "(1)", "a:"])
def test_scans_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * 50_000 + "1x"
    assert len([*find_strict_spans(text), *find_loose_spans(text)]) < 10 * len(text)
    assert time.process_time() - start_time < 5


def test_recall_precision_and_calibration_on_holdout_set(background, model):
    holdout_df = generate_synthetic_examples(
        background, 1500, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = detect_pii(holdout_df, model).collect()
    true_spans = {(row.doc_id, *span) for row in rows for span in row.truth}
    detected_spans = {
        (row.doc_id, *span[:3]): span for row in rows for span in row.spans
    }
    loose_probabilities = {
        key: span.probability for key, span in detected_spans.items() if not span.strict
    }
    assert len(true_spans & detected_spans.keys()) >= 0.98 * len(true_spans)
    assert len(true_spans & loose_probabilities.keys()) >= 0.95 * len(
        loose_probabilities
    )
    assert sum(loose_probabilities.values()) == pytest.approx(
        len(true_spans & loose_probabilities.keys()), rel=0.03
    )


def test_redacts_pii_by_format_and_context(spark, model):
    cases = {
        "😀 write to ann.lee@mail.example.org today": "😀 write to _ today",
        "or to ann [at] mail [dot] example now": "or to _ now",
        "to zoé.roux@mail.example please": "to _ please",
        "from 192.0.2.17 and 2001:db8::8a2e:73 alike": "from _ and _ alike",
        "pay with 4111 1111 1111 1111 soon": "pay with _ soon",
        "mistyped as 4111111111111112 here": "mistyped as _ here",
        "ring (202) 555-0143 or +1 (202) 555-0199": "ring _ or _",
        'set token = "3f9a1c77be02d45e8a6b90c1d2e3f4a5b6c7d8e9" first': 'set token = "_" first',
    }
    non_pii_texts = [
        "your order 4111111111111112 has left",
        "on 2024-03-15 it rose by 3.14159265 to 1 250 000",
        "see commit 3f9a1c77be02d45e8a6b90c1d2e3f4a5b6c7d8e9 too",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    redacted = redact(
        detect_pii(documents(spark, make_documents(*cases)), model), "_"
    ).collect()
    assert [row.text for row in sorted(redacted)] == list(cases.values())


def test_detects_spans_and_preserves_edge_case_rows(spark, model):
    long_doc = document(None, generate_text("long", 40_000) + " a@b.example")
    rows = redact(
        detect_pii(documents(spark, EDGE_CASE_ROWS + [long_doc, long_doc]), model)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    text_length = len(long_doc["text"])
    assert [span[:3] for row in rows for span in row.spans] == [
        ("email", text_length - 11, text_length)
    ] * 2
    assert {row.text for row in rows if not row.spans} == {
        row["text"] for row in EDGE_CASE_ROWS
    }
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def test_empty_table_yields_synthetic_examples_and_no_detections(spark, model):
    assert generate_synthetic_examples(documents(spark, []), 10).count() == 10
    assert detect_pii(documents(spark, []), model).collect() == []
