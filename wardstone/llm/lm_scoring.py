"""Stupid Backoff language model scoring (Brants et al., 2007) using corpus-wide n-gram counts.

The model stays distributed. For each order, documents are exploded into hashed n-grams, which are
shuffled by hash to the partitions of a count table and joined to it there. The resulting counts
are then aggregated into per-document scores.

Shuffling one row per n-gram would need about ten times the corpus size on disk. Instead, documents
are grouped into blocks of a few megabytes, and each block emits one row per partition with its
distinct n-grams and their counts as packed arrays. An n-gram is therefore shuffled once per block,
regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from wardstone.llm.batches import (
    Words,
    slice_bytes,
    sizes_to_offsets,
    scramble,
    to_bytes_and_offsets,
    slice_batches,
)
from wardstone.llm.frames import materialize, sanitize_text
from wardstone.operators.joins import union_by_name

WORDS_PER_PARTITION = 1_500_000

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, vocabulary binary, words binary"
)
_NGRAMS_SCHEMA = (
    "block long, part int, scored boolean, ngrams binary, small binary, large binary"
)
_COUNTS_SCHEMA = "block long, part int, small binary, large binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log_score double"
)


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    words_per_partition: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Score each row using n-gram counts from ``reference``, or from all other rows if omitted.

    Without a reference, scoring is leave-one-out, since counting a document's own n-grams would
    prevent any backoff. Copies and duplicate rows still count. Words are lowercased and stripped of
    leading and trailing punctuation before comparison.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context and multiplied by ``backoff`` for each longer, unknown n-gram. An unknown
    word is scored as if seen once, after one more backoff. N-grams don't cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unknown``, ``log_score`` (the sum of the
    natural logarithms) and ``perplexity``. A text without words has score 0 and null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor in (0, 1]."
        )
    leave_one_out = reference is None
    corpora = [_encode_blocks(docs, scored=True, counted=leave_one_out)]
    if not leave_one_out:
        corpora.append(_encode_blocks(reference, scored=False, counted=True))
    blocks = materialize(
        union_by_name(corpora).withColumn("block", monotonically_increasing_id())
    )

    block_words = expr("aggregate(sizes, 0L, (total, size) -> total + size)")
    totals = blocks.agg(
        F.sum(block_words), F.sum(when(col("counted"), block_words))
    ).first()
    total_words, counted_words = (total or 0 for total in totals)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_words / words_per_partition))

    # The highest order has the largest shuffle, so run it first, while disk usage is lowest.
    counts = union_by_name(
        materialize(
            _explode_ngrams(blocks, n, num_partitions)
            .groupBy("part")
            .applyInArrow(_count_and_join, _COUNTS_SCHEMA)
        ).withColumn("n", lit(n))
        for n in range(order, 0, -1)
    )

    def score_block(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _sum_scores(
            _Block(block), ngram_counts, order, backoff, counted_words, leave_one_out
        )

    return (
        blocks.filter("scored")
        .groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
        .withColumn("perplexity", expr("exp(-try_divide(log_score, n_words))"))
    )


def _encode_blocks(docs: DataFrame, *, scored: bool, counted: bool) -> DataFrame:
    """Return one row per block of documents, with words encoded as indices into a hash vocabulary."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            vocabulary, vocab_indices = np.unique(
                words.form_hashes(), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "sizes": pa.array([np.diff(words.offsets)]),
                    "vocabulary": [vocabulary.tobytes()],
                    "words": [_to_byte_planes(vocab_indices.astype("<u4")[words.form])],
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    flag_columns = {"scored": lit(scored), "counted": lit(counted)}
    return texts.mapInArrow(encode_batches, _BLOCKS_SCHEMA).withColumns(flag_columns)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group the bytes of 32-bit values by position (byte stream split) to improve compression."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


class _Block:
    """A decoded block with per-word arrays: ``hashes``, ``document`` index and ``position`` in it."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.sizes = row["sizes"][0].values.to_numpy()
        planes = np.frombuffer(row["words"][0].as_py(), np.uint8).reshape(4, -1)
        vocab_indices = np.ascontiguousarray(planes.T).view("<u4").ravel()
        self.hashes = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)[
            vocab_indices
        ]
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.position = (
            np.arange(len(vocab_indices)) - sizes_to_offsets(self.sizes)[self.document]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each n-gram's last word, and the n-gram hashes."""
        ends = np.flatnonzero(self.position >= n - 1)
        hashes = self.hashes[ends]
        for lag in range(1, n):
            hashes = scramble(scramble(hashes) + self.hashes[ends - lag])
        return ends, hashes


def _explode_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return one row per block and hash range, with its sorted distinct n-grams and their counts."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            ngrams, counts = np.unique(_Block(row).ngrams(n)[1], return_counts=True)
            partition_ids, starts = np.unique(
                (ngrams >> 32) * num_partitions >> 32, return_index=True
            )
            offsets = np.append(starts, len(ngrams))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(partition_ids)),
                    "part": partition_ids.astype(np.int32),
                    "scored": pa.repeat(row["scored"][0], len(partition_ids)),
                    "ngrams": slice_bytes(ngrams, offsets).cast(pa.binary()),
                    **_pack_counts(counts * row["counted"][0].as_py(), offsets),
                }
            )

    return blocks.mapInArrow(explode_batches, _NGRAMS_SCHEMA)


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Build one partition of the count table and join the totals back to each block's n-grams."""
    ngrams, offsets = _unpack_column(rows["ngrams"], np.uint64)
    _, ngram_indices = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(ngram_indices, _unpack_counts(rows)).astype(np.int64)
    joined = {
        "block": rows["block"],
        "part": rows["part"],
        **_pack_counts(totals[ngram_indices], offsets),
    }
    return pa.table(joined).filter(rows["scored"])


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack one byte per count in ``small``. The rare counts >= 255 are stored in full in ``large``."""
    large_indices = np.flatnonzero(counts >= 255)
    return {
        "small": slice_bytes(np.minimum(counts, 255).astype(np.uint8), offsets).cast(
            pa.binary()
        ),
        "large": slice_bytes(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ).cast(pa.binary()),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _unpack_column(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == 255] = _unpack_column(rows["large"], np.int64)[0]
    return counts


def _unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _sum_scores(
    block: _Block,
    ngram_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    counted: bool,
) -> pa.Table:
    """Sum word scores per document. Orders run low to high, so the longest known n-gram is used."""
    num_docs = len(block.sizes)
    context_counts = np.maximum(corpus_words - counted * block.sizes, 1)[block.document]
    ratios = 1 / context_counts
    matched_order = np.zeros(len(context_counts), np.int64)
    for n in range(1, order + 1):
        ends, hashes = block.ngrams(n)
        _, ngram_indices = np.unique(hashes, return_inverse=True)
        packed_counts = ngram_counts.filter(ngram_counts["n"].to_numpy() == n).sort_by(
            "part"
        )
        counts = np.zeros(len(context_counts), np.int64)
        counts[ends] = _unpack_counts(packed_counts)[ngram_indices]
        if counted:
            ngram_doc_keys = ngram_indices * num_docs + block.document[ends]
            _, key_indices, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= in_doc_counts[key_indices]
        is_known = counts > 0
        ratios[is_known], matched_order[is_known] = (
            counts[is_known] / context_counts[is_known],
            n,
        )
        context_counts = np.roll(counts, 1)
    backoffs = np.minimum(block.position + 1, order) - matched_order

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(block.document, values, num_docs).astype(dtype)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.sizes,
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "n_unknown": sum_by_document(matched_order == 0, np.int64),
            "log_score": sum_by_document(
                np.log(ratios) + backoffs * math.log(backoff), np.float64
            ),
        }
    )
