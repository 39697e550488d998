"""Span-level deduplication: remove repeated sequences of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_set,
    explode,
    expr,
    inline,
    struct,
    when,
)

from wardstone.llm.batches import Words, scramble, to_bytes_and_offsets, slice_batches
from wardstone.llm.columns import slices_outside_spans
from wardstone.llm.frames import (
    KEY,
    nest_with_key,
    materialize,
    sanitize_text,
    unnest_row,
)
from wardstone.operators.joins import lookup

# Both patterns are matched against a word including its trailing whitespace.
SENTENCE_END = r"""[.!?…。！？]["')\]»’”]*[ \t-\r]*$|\n"""
CLAUSE_END = r"[,;:][ \t-\r]*$"

_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "doc_order long, doc_hash long, hashes array<long>, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class SpanRule:
    """Minimum span lengths for treating a repeat as a duplicate rather than a coincidence.

    A span needs at least ``sentences`` sentences and ``min_words`` words, or at least
    ``long_words`` words. A sentence ends at terminal punctuation or a line break. Sentences longer
    than ``max_sentence_words`` are split at content-defined boundaries, preferring clause
    punctuation such as commas, so that all copies are split the same way.

    A repeated passage of ``long_words + 2 * max_sentence_words`` words (50 by default) therefore
    contains a span even if it has no punctuation or starts mid-sentence.
    """

    sentences: int = 3
    min_words: int = 10
    long_words: int = 20
    max_sentence_words: int = 15

    def __post_init__(self) -> None:
        if (
            min(
                self.sentences, self.min_words, self.long_words, self.max_sentence_words
            )
            < 1
        ):
            raise ValueError("All sizes of a span rule must be at least 1.")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence in a span already seen in the same document or an earlier one.

    Spans are compared by a 64-bit hash of their words, ignoring case, whitespace and punctuation
    around words. A sentence is removed along with its trailing whitespace.

    Returns every row, with ``text`` cleaned and ``n_removed_chars`` added. Text with nothing to
    remove, including null, is unchanged. Exact duplicate rows count as one document.
    """
    keyed_docs = nest_with_key(docs)
    spans = materialize(_extract_spans(keyed_docs, rule))
    # Nearly all spans are unique, so count the hashes first to avoid shuffling their positions.
    span_counts = spans.select(explode("hashes").alias("span")).groupBy("span").count()
    duplicate_hashes = materialize(span_counts.filter("count > 1").select("span"))
    zipped = arrays_zip("hashes", "starts", "ends")
    occurrences = spans.select(*KEY, inline(zipped).alias("span", "start", "end"))
    duplicates = materialize(
        lookup(occurrences, duplicate_hashes, ["span"], "left_semi")
    )

    position = struct(*KEY, "start")
    first_occurrences = duplicates.groupBy("span").agg(F.min(position).alias("first"))
    spans_to_remove = materialize(
        lookup(duplicates, first_occurrences, ["span"], "inner")
        .filter(position > col("first"))
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "end")).alias("cuts"))
    )

    parts = slices_outside_spans(
        sanitize_text("row.text").cast("binary"), col("cuts")
    ).cast("array<string>")
    cleaned_text = when(col("cuts").isNull(), col("row.text")).otherwise(
        array_join(parts, "")
    )
    cleaned = lookup(keyed_docs.select(*KEY, "row"), spans_to_remove, KEY).withColumn(
        "rest", cleaned_text
    )
    removed_chars = expr("bigint(if(cuts IS NULL, 0, length(row.text) - length(rest)))")
    return unnest_row(cleaned, text=col("rest"), n_removed_chars=removed_chars)


def _extract_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each document's span hashes with their start and end byte offsets."""

    def extract_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            hashes = words.form_hashes()[words.form]
            start, stop = _shortest_spans(
                find_sentence_boundaries(words, hashes, rule), words.offsets, rule
            )
            doc_idx = np.searchsorted(words.offsets, start, "right") - 1
            text_size = np.diff(to_bytes_and_offsets(batch["text"])[1])[doc_idx]
            is_doc_end = stop == words.offsets[doc_idx + 1]
            ends = np.where(is_doc_end, text_size, np.append(words.starts, 0)[stop])
            columns = {
                "hashes": _hash_word_ranges(hashes, start, stop).view(np.int64),
                "starts": words.starts[start].astype(np.int32),
                "ends": ends.astype(np.int32),
            }
            offsets = np.searchsorted(start, words.offsets).astype(np.int32)
            arrays = {
                name: pa.ListArray.from_arrays(offsets, columns[name])
                for name in columns
            }
            yield pa.record_batch({name: batch[name] for name in KEY} | arrays)

    return docs.select(*KEY, "text").mapInArrow(extract_batch_spans, _SPANS_SCHEMA)


def find_sentence_boundaries(
    words: Words, hashes: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the word index of each sentence start, followed by the total word count.

    Long sentences are split by winnowing (Schleimer et al., 2003): in each window with no sentence
    end, the lowest-ranked word ends a sentence. Clause-ending words rank lowest, with ties broken
    by hash.
    """
    is_end = words.matching(SENTENCE_END)
    is_end[words.offsets[words.offsets > 0] - 1] = True
    rank = (hashes >> 34) + np.where(words.matching(CLAUSE_END), 1, 1 << 31).astype(
        np.uint64
    )
    window_min = np.where(is_end, 0, rank) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < rule.max_sentence_words:
        step = min(width, rule.max_sentence_words - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    is_end[window_min & 0xFFFFFFFF] = True
    return np.concatenate(([0], np.flatnonzero(is_end) + 1))


def _shortest_spans(
    bounds: np.ndarray, doc_offsets: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest spans starting and ending at each boundary, as sorted word ranges.

    These cover every longer span, so longer spans don't need to be hashed.
    """
    indices = np.arange(len(bounds))

    def find_next_bound(num_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds + num_words)

    def find_prev_bound(num_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds - num_words, "right") - 1

    min_stop = np.maximum(indices + rule.sentences, find_next_bound(rule.min_words))
    max_start = np.minimum(indices - rule.sentences, find_prev_bound(rule.min_words))
    start = np.concatenate(
        (indices, np.maximum(max_start, find_prev_bound(rule.long_words)))
    )
    stop = np.concatenate(
        (np.minimum(min_stop, find_next_bound(rule.long_words)), indices)
    )
    in_range = (start >= 0) & (stop < len(bounds))
    packed_ranges = np.sort(bounds[start[in_range]] << 32 | bounds[stop[in_range]])
    start, stop = np.divmod(
        packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], 1 << 32
    )
    within_doc = stop <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
    return start[within_doc], stop[within_doc]


def _hash_word_ranges(
    hashes: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each word range using prefix sums modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(hashes * powers(_HASH_BASE)))
    )
    return scramble(
        (sums[stop] - sums[start]) * powers(pow(_HASH_BASE, -1, 1 << 64))[start]
    )
