"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless
of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from wardstone.llm.frames import read_documents, materialize, unnest_row
from wardstone.llm.line_dedup import remove_similar_lines
from wardstone.llm.packing import tokenize_into_pieces, pack_pieces
from wardstone.llm.quality import filter_by_policy
from wardstone.llm.queries import build_source_mix
from wardstone.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and update ``n_chars``.

    A document is dropped only if this removes all of its words. Documents with no removed lines,
    including null texts and duplicate rows, are unchanged.
    """
    deduped_df = remove_similar_lines(_nest_other_columns(docs, "doc_id", "text"))
    is_unchanged = col("n_removed_lines") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unnest_row(
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S")), **updates
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each cluster of near-duplicates.

    Rows are linked when their SimHashes over 3-word shingles are within Hamming distance 2.
    Duplicate rows form a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that sources match their target weights.

    Null is treated as its own source, duplicate rows count separately, and texts without words
    are dropped.
    """
    mixed_df = build_source_mix(
        _nest_other_columns(docs, "doc_id", "text", "source")
    ).documents()
    return unnest_row(mixed_df, text=col("text"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including each copy of an upsampled row, into 2,048-token sequences.

    Returns one row per piece with its token ids. Null or empty text yields only the separator token.
    """
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def _nest_other_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the rest in ``row`` to avoid column name collisions."""
    return docs.select(*input_cols, struct("*").withField("text", lit("")).alias("row"))
