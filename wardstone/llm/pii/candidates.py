"""Candidate PII span generation, with format and context features."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardstone.llm.frames import KEY
from wardstone.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    is_valid,
    find_loose_spans,
    find_strict_spans,
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write correo courriel",
    "ip": "ip host client address server login",
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": "phone call tel mobile fax cell telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "token secret key password passwd pwd bearer",
}
NON_PII_KEYWORDS = (
    "order invoice version release build isbn sku serial tracking ticket commit checksum sha digest"
    " total population price timestamp section item"
)

CONTEXT_CHARS = 48
ROWS_PER_BATCH = 10_000

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(keywords.split()) for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_DATE = re.compile(
    r"(?:19|20)\d\d[-.][01]\d[-.][0-3]\d|[0-3]?\d[-.][0-3]?\d[-.](?:19|20)\d\d"
)
_SCHEMA = (
    "doc_order long, doc_hash long, kind string, start long, end long, strict boolean,"
    " features array<double>"
)


def generate_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate span in the keyed documents.

    Each row has ``kind``, ``start``, ``end`` and ``features``. ``strict`` flags strict pattern
    matches, which don't need to be classified.
    """

    def iter_candidate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_order, doc_hash, text in zip(*batch.columns):
            key = (doc_order.as_py(), doc_hash.as_py())
            text = text.as_py()
            strict_spans = set(find_strict_spans(text))
            for span in sorted(strict_spans.union(find_loose_spans(text))):
                yield (*key, *span, span in strict_spans, extract_features(text, *span))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*KEY, "kind", "start", "end", "strict", "features"]
        rows = (row for batch in batches for row in iter_candidate_rows(batch))
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], names=names
            )

    prefiltered = documents.filter(col("text").rlike(PREFILTER_PATTERN)).select(
        *KEY, "text"
    )
    return prefiltered.mapInArrow(scan_partition, _SCHEMA)


def extract_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Build a span's feature vector from its one-hot encoded kind, format and context."""
    left_context = text[max(0, start - CONTEXT_CHARS) : start]
    features = [
        *(kind == known_kind for known_kind in KINDS),
        *_format_features(kind, text[start:end]),
        *_context_features(kind, left_context, text[end : end + 3]),
    ]
    return [float(value) for value in features]


def _format_features(kind: str, value: str) -> list[float]:
    group_lengths = [len(digits) for digits in re.findall(r"[0-9]+", value)] or [0]
    char_counts, length = Counter(value), len(value)
    return [
        is_valid(kind, value),
        length,
        sum(group_lengths),
        sum(group_lengths) / length,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(char_counts[char] for char in " -.:/"),
        sum(char in char_counts for char in " -."),
        value[0] in "+(0",
        char_counts["("] != char_counts[")"],
        _DATE.match(value) is not None,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[float]:
    preceding_words = re.findall(r"[^\W\d_]+", left_context.lower())[-3:]
    other_keyword_sets = (
        keywords for other, keywords in _CONTEXT_KEYWORD_SETS.items() if other != kind
    )
    attached_prefix = re.search(r"(?:\w[.-]?|[+(]|[0-9]\) ?)\Z", left_context[-3:])
    return [
        not _CONTEXT_KEYWORD_SETS[kind].isdisjoint(preceding_words),
        not _NON_PII_KEYWORD_SET.isdisjoint(preceding_words),
        any(
            not keywords.isdisjoint(preceding_words) for keywords in other_keyword_sets
        ),
        bool(attached_prefix or re.match(r"[.-]?\w|\) ?[0-9]", right_context)),
        bool(re.search(r"[0-9] \Z", left_context[-2:]))
        + bool(re.match(r" \(?[0-9]", right_context)),
        bool(re.search(r"""[=:] ?["']?\Z""", left_context[-3:])),
    ]
