"""Queries that run each corpus operator on the full ``documents`` table with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from wardstone.llm import quality
from wardstone.llm.frames import read_documents, materialize
from wardstone.llm.line_dedup import remove_similar_lines
from wardstone.llm.lm_scoring import score_documents
from wardstone.llm.mixing import MixPlan, cyclic_weights, plan_mix
from wardstone.llm.packing import tokenize_into_pieces, pack_pieces
from wardstone.llm.pii.examples import generate_synthetic_examples
from wardstone.llm.pii.model import fit_span_model
from wardstone.llm.pii.patterns import STRICT_KINDS
from wardstone.llm.pii.redaction import detect_pii
from wardstone.llm.simhash import find_near_duplicate_groups
from wardstone.llm.span_dedup import remove_repeated_spans
from wardstone.llm.token_counts import length_histogram

SOURCE_WEIGHTS = (5, 2, 1)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_documents(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals."""
    return length_histogram(read_documents(spark, data_dir))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier spans removed."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all spans as text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    detections = detect_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    strict_spans = expr("filter(spans, span -> span.strict)")

    def count_strict_spans(kind: str) -> Column:
        kind_spans = F.filter(strict_spans, lambda span: span.kind == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    return remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences and its checksum."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its assigned shards."""
    return build_source_mix(read_documents(spark, data_dir)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and result under the current policy."""
    metrics = materialize(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", quality.BASE_POLICY.violations() != 0
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def build_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the corpus, cycling through ``SOURCE_WEIGHTS`` for its sources."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
