"""Near-duplicate detection using 64-bit SimHash and meet-in-the-middle Hamming ball hashing.

If two fingerprints are within a given Hamming distance, their balls of half that radius (rounded
up) intersect. Each distinct fingerprint is therefore exploded into the variants in its half-radius
ball and shuffled by variant. Unlike an LSH band, a variant can't become a hot key: it matches at
most one ball of distinct fingerprints (65 for a radius of 2), regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    first,
    struct,
    xxhash64,
)

from wardstone.llm.components import find_component_roots
from wardstone.llm.frames import KEY, nest_with_key, materialize, unnest_row
from wardstone.operators.joins import lookup

HASH_SEED = 42
MAX_RADIUS = 4

_SHINGLES_PER_BATCH = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash fingerprint of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, and every occurrence of a shingle counts. Text with fewer than ``shingle_words``
    words is treated as a single shingle; text with no words has fingerprint 0.
    """
    words = text.lower().split()
    ngrams = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every input row.

    Fingerprints that differ in at most ``radius`` bits belong to the same connected component.
    ``component_id`` is the component's minimum ``doc_id``, or null if all its ids are null. Texts
    with no words share fingerprint 0. Duplicate rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, radius)
    component_ids = clusters.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labeled = lookup(clusters, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    return lookup(
        fingerprints.select("doc_id", "fingerprint"), labeled, ["fingerprint"], "inner"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the first document of each component unchanged, dropping exact duplicates too."""
    clusters = _cluster_fingerprints(_compute_fingerprints(docs, shingle_words), radius)
    first_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    unique_docs = nest_with_key(docs).select(*KEY, "row").dropDuplicates(KEY)
    return unnest_row(unique_docs.join(first_keys, KEY, "left_semi"))


def build_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges (``high > low``) connecting distinct fingerprints within ``radius`` bits.

    Instead of generating all pairs that share a variant, each fingerprint is paired only with the
    one nearest to that variant. If two fingerprints are within the radius via the variant, both are
    within the radius of the nearest one, so connected components are preserved. The result may
    contain duplicate edges.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}; larger balls are too big."
        )
    flip_masks = (
        sum(1 << bit for bit in bits)
        for count in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    )
    masks_sql = ", ".join(f"{(mask + 2**63) % 2**64 - 2**63}L" for mask in flip_masks)
    variant_window = Window.partitionBy(expr("fingerprint ^ mask")).orderBy(
        bit_count("mask"), "fingerprint"
    )
    nearest = first("fingerprint").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        fingerprints.selectExpr("fingerprint", f"explode(array({masks_sql})) AS mask")
        .withColumn("hub", nearest)
        .filter(f"bit_count(fingerprint ^ hub) BETWEEN 1 AND {radius}")
        .selectExpr(
            "greatest(fingerprint, hub) AS high", "least(fingerprint, hub) AS low"
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = nest_with_key(docs).select(*KEY, "doc_id", col("text").cast("binary"))
    schema = "doc_order long, doc_hash long, doc_id long, fingerprint long"
    return materialize(texts.mapInArrow(hash_batches, schema))


def _cluster_fingerprints(docs: DataFrame, radius: int) -> DataFrame:
    """Return the ``least_id``, ``first`` document key and component ``root`` per fingerprint."""
    groups = docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), F.min(struct(*KEY)).alias("first")
    )
    # Repartition explicitly so AQE doesn't coalesce small partitions just before the explode.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = groups.select("fingerprint").repartition(
        num_partitions, xxhash64("fingerprint")
    )
    clusters = lookup(
        groups,
        find_component_roots(build_hamming_edges(nodes, radius)),
        {"node": "fingerprint"},
    )
    return clusters.withColumn("root", coalesce("root", "fingerprint"))
