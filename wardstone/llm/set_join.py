"""Filtering and verification for an exact Jaccard self-join (Xiao et al., 2008) in Spark SQL.

Each set is a row with ``line_id``, ``place`` (its sort order) and ``tokens`` (distinct strings).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from wardstone.llm.columns import int_array_literal, make_struct
from wardstone.llm.frames import materialize
from wardstone.operators.joins import lookup

BITMAP_LONGS = 4

# Comparison budget per entry in the first pass, and the factor by which it grows in each pass.
INITIAL_PROBE_LIMIT = 64
PROBE_GROWTH_FACTOR = 16

# A token is common if it occurs in more sets than this and is the most frequent in its hash bucket.
# The bucket count caps the size of the common-token lookup table sent to every task.
COMMON_TOKEN_THRESHOLD = 64
COMMON_TOKEN_BUCKETS = 1 << 15


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and its derived bounds, as SQL using integer arithmetic."""

    value: Fraction

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap between two similar sets of the given sizes."""
        num, denom = self.value.as_integer_ratio()
        return (
            f"(({size} + {other_size}) * {num}L + {num + denom - 1}) DIV {num + denom}"
        )

    def may_lack(self, size: str) -> str:
        """Return SQL for the maximum number of a set's tokens missing from a similar set."""
        num, denom = self.value.as_integer_ratio()
        return f"(({size}) * {denom - num}L DIV {denom})"

    def may_differ(self, overlap: str) -> str:
        """Return SQL for the maximum symmetric difference size of similar sets with this overlap."""
        num, denom = self.value.as_integer_ratio()
        return f"(({overlap}) * {denom - num}L DIV {num})"

    def lengths_fit(self, size: str, other_size: str) -> str:
        """Return the SQL predicate for the length filter."""
        return f"least({size}, {other_size}) >= {self.overlap(size, other_size)}"


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Verify pairs of ids ``a`` and ``b``, and return the ``line_id`` of each match's later set."""
    records = sets.select("line_id", struct("place", "tokens").alias("member"))
    joined = lookup(
        pairs, records.withColumnRenamed("member", "x"), {"line_id": "a"}, "inner"
    )
    joined = lookup(
        joined, records.withColumnRenamed("member", "y"), {"line_id": "b"}, "inner"
    )
    min_overlap = threshold.overlap("size(x.tokens)", "size(y.tokens)")
    return (
        joined.filter(f"size(array_intersect(x.tokens, y.tokens)) >= {min_overlap}")
        .selectExpr("if(x.place > y.place, a, b) AS line_id")
        .distinct()
    )


def find_near_duplicate_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ``line_id`` of each set similar to an earlier one, regardless of cluster size.

    One match is enough, so a near-duplicate cluster is never expanded into all of its pairs. Each
    set is first compared with two representatives per prefix token: the earliest set, and the one
    with the fewest rarer tokens, which is likely the original. Sets that match neither are probed
    against progressively larger samples of each posting list, and the full list in the last pass.
    """
    entries = materialize(_prefix_entries(sets, threshold))
    representatives = entries.groupBy("token").agg(
        array(F.min("x"), min_by("x", struct("x.position", "x.place"))).alias("hubs")
    )
    initial_pairs = lookup(entries, representatives, ["token"], "inner").select(
        "x", explode("hubs").alias("y")
    )
    matched = materialize(
        verify_candidate_pairs(
            _filter_candidate_pairs(initial_pairs, threshold), sets, threshold
        )
    )

    # The first shared token of a match falls in the smaller set's shorter indexing prefix. So lines
    # from one template, which differ in their rarest tokens, never join on the template's tokens.
    in_index_prefix = expr(
        f"x.size - x.position >= {threshold.overlap('x.size', 'x.size')}"
    )
    join_keys = ["token", "early"]
    postings = entries.withColumn("early", in_index_prefix).withColumnRenamed("x", "y")
    probe_flags = when(in_index_prefix, lit([True, False])).otherwise(lit([True]))
    probes = entries.withColumn("early", explode(probe_flags))
    probes = lookup(
        probes, postings.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    probe_limit = INITIAL_PROBE_LIMIT
    while True:
        probes = materialize(
            lookup(probes, matched, {"line_id": "x.line_id"}, "left_anti")
        )
        hot_keys = probes.groupBy(*join_keys).count().filter(f"`count` > {probe_limit}")
        is_last_pass = hot_keys.isEmpty()
        sample_filter = (
            f"`count` IS NULL OR pmod(xxhash64(y.line_id), `count`) < {probe_limit}"
        )
        # Materialize, or the next join would inherit this partitioning and couldn't split a hot key.
        sampled_postings = (
            postings
            if is_last_pass
            else materialize(
                lookup(postings, hot_keys, join_keys).filter(sample_filter)
            )
        )
        pairs = _filter_candidate_pairs(
            lookup(probes, sampled_postings, join_keys, "inner"), threshold
        )
        matched = materialize(
            matched.union(verify_candidate_pairs(pairs, sets, threshold))
        )
        if is_last_pass:
            return matched
        probe_limit *= PROBE_GROWTH_FACTOR


def _prefix_entries(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per ``token`` in each set's rarest-first prefix; any match must share one."""
    hashed = sets.selectExpr(
        "line_id", "place", "transform(tokens, t -> xxhash64(t)) AS tokens"
    )
    sorted_sets = _sort_tokens_by_frequency(materialize(hashed))
    bitmap = f"""transform(sequence(0, {BITMAP_LONGS - 1}), part -> aggregate(
        filter(tokens, token -> pmod(token >> 6, {BITMAP_LONGS}) = part),
        0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63))))"""
    prefix = f"slice(tokens, 1, int({threshold.may_lack('size(tokens)')}) + 1)"
    return (
        sorted_sets.selectExpr("*", "size(tokens) AS size", f"{bitmap} AS bitmap")
        .selectExpr("*", f"posexplode({prefix}) AS (position, token)")
        .selectExpr("token", "struct(place, line_id, size, position, bitmap) AS x")
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's hashed ``tokens`` by the exact number of sets containing them.

    Counts for common tokens come from an inline lookup table, and only the rest need a join. A large
    near-duplicate cluster therefore shuffles only its differing tokens, not the shared ones.
    """
    counts = materialize(
        sets.select(explode("tokens").alias("token")).groupBy("token").count()
    )

    def get_bucket(token: Column) -> Column:
        return token.bitwiseAND(COMMON_TOKEN_BUCKETS - 1).cast("int")

    # An empty bucket holds a sentinel from another bucket, so none of its own tokens can match it.
    top_tokens = [bucket + 1 for bucket in range(COMMON_TOKEN_BUCKETS)]
    top_counts = [0] * COMMON_TOKEN_BUCKETS
    by_bucket = counts.filter(col("count") > COMMON_TOKEN_THRESHOLD).groupBy(
        get_bucket(col("token"))
    )
    for bucket, most_frequent in by_bucket.agg(
        F.max(struct("count", "token"))
    ).collect():
        top_counts[bucket], top_tokens[bucket] = most_frequent

    def is_common(token: Column) -> Column:
        return get(int_array_literal(top_tokens), get_bucket(token)) == token

    def with_count(token: Column) -> Column:
        return make_struct(
            count=get(int_array_literal(top_counts), get_bucket(token)), token=token
        )

    uncommon_token = explode(F.filter("tokens", lambda token: ~is_common(token))).alias(
        "token"
    )
    uncommon_counts = (
        lookup(sets.select("line_id", uncommon_token), counts, ["token"], "inner")
        .groupBy("line_id")
        .agg(collect_list(struct("count", "token")).alias("others"))
    )
    common_counts = transform(F.filter("tokens", is_common), with_count)
    tokens_with_counts = concat(coalesce("others", array()), common_counts)
    return sets.join(uncommon_counts, "line_id", "left").select(
        "line_id", "place", sort_array(tokens_with_counts)["token"].alias("tokens")
    )


def _filter_candidate_pairs(
    entry_pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return distinct id pairs whose ``x`` and ``y`` pass the length, position and bitmap filters.

    Each token flips one bitmap bit, so the Hamming distance between two bitmaps is a lower bound on
    the number of differing tokens.
    """
    min_overlap = threshold.overlap("x.size", "y.size")
    hamming_distance = " + ".join(
        f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])" for i in range(BITMAP_LONGS)
    )
    return (
        entry_pairs.filter(threshold.lengths_fit("x.size", "y.size"))
        .filter(f"least(x.size - x.position, y.size - y.position) >= {min_overlap}")
        .filter(f"{hamming_distance} <= x.size + y.size - 2 * ({min_overlap})")
        .filter("y.place < x.place")
        .selectExpr("x.line_id AS a", "y.line_id AS b")
        .distinct()
    )
