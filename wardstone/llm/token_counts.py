"""Exact corpus token statistics, computed from a histogram of document token lengths.

The corpus is tokenized once and all other statistics are derived from the histogram, which has at
most ``sqrt(2 * total_tokens) + 1`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit

from wardstone.llm.batches import slice_batches
from wardstone.llm.frames import add_running_totals, materialize, sanitize_text
from wardstone.llm.tokenizer import Encoder, read_tokenizer

LENGTHS_PER_TASK = 256


def token_lengths(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, excluding special tokens (0 for null text)."""
    tokenizer_json = read_tokenizer(tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(tokenizer_json)
            _, offsets = encoder.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(count_tokens, "doc_id long, n_tokens long")


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``. Duplicate input rows are counted.

    - ``documents``, ``tokens``: totals for documents of exactly that length.
    - ``documents_from``, ``tokens_from``: totals for documents of at least that length.
    - ``total_documents``, ``total_tokens``: totals for the corpus.
    - ``quantile``: the fraction of documents of at most that length.
    - ``truncated_tokens``: the corpus token count if every document is truncated to that length.
    """
    counts = materialize(
        token_lengths(docs, tokenizer_file)
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    )
    total_documents, total_tokens = counts.agg(
        F.sum("documents"), F.sum("tokens")
    ).first()
    cumulative_counts = add_running_totals(
        counts,
        {"documents_from": "documents", "tokens_from": "tokens"},
        bucket=expr(f"-(n_tokens DIV {LENGTHS_PER_TASK})"),
        order=[desc("n_tokens")],
    )
    return cumulative_counts.select(
        "*",
        lit(total_documents).cast("long").alias("total_documents"),
        lit(total_tokens).cast("long").alias("total_tokens"),
    ).selectExpr(
        "*",
        "(total_documents - documents_from + documents) / total_documents AS quantile",
        "total_tokens - tokens_from + n_tokens * documents_from AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute truncation totals per ``context_limit``, even if no document has that exact length.

    Returns ``documents_cut``, ``tokens_lost`` and ``tokens_kept``; no rows for an empty corpus.
    """
    over_limit_sql = (
        "coalesce(max({}) FILTER (WHERE n_tokens > context_limit), 0)".format
    )
    tokens_lost_sql = f"{over_limit_sql('tokens_from')} - context_limit * {over_limit_sql('documents_from')}"
    return (
        histogram.withColumn("context_limit", explode(lit(sorted(set(limits)))))
        .groupBy("context_limit")
        .agg(
            expr(f"{over_limit_sql('documents_from')} AS documents_cut"),
            expr(f"{tokens_lost_sql} AS tokens_lost"),
            expr(f"max(total_tokens) - ({tokens_lost_sql}) AS tokens_kept"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` that covers that fraction of documents."""
    exact_probabilities = array(
        *(lit(Decimal(str(p))) for p in sorted(set(probabilities)))
    )
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .filter(
            "total_documents - documents_from + documents >= share * total_documents"
        )
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
