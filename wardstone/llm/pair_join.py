"""Self-join of lines on pairs of adjacent prefix tokens, implemented with Spark expressions.

Each index entry holds a token ``pair`` and its ``position``, plus the line's ``line_id``, ``size``
and ``BITMAP_COLUMNS``. Unrelated lines share pairs by chance, and these false positives grow
quadratically with corpus size. A bitmap filter in the join condition prunes them, so they are
never shuffled or stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from wardstone.llm.frames import materialize
from wardstone.llm.set_join import JaccardThreshold
from wardstone.operators.joins import lookup, union_by_name

# Each token flips one bitmap bit: one bit of the token selects the column, six others the offset.
BITMAP_COLUMNS = ("even_bits", "odd_bits")

# Above this many tokens the bitmap filter is less selective, so lines must share a second pair.
LONG_LINE = 64

# Entries are joined in this many sequential batches, so only one batch is on disk at a time.
SHARES = 3

# A pair is hot if it has over 1 / MAX_HOT_PAIRS of all entries, which also caps the hot pair count.
MAX_HOT_PAIRS = 1 << 15


def prefix_length_sql(size: str, threshold: JaccardThreshold) -> str:
    """Return SQL for the prefix length covering a line's first intact pair (second for long lines).

    The length is measured in pairs. The first intact pair is preceded by at most the tokens unique
    to this line, plus one shared token for each token in the symmetric difference of the two lines.
    The last token is paired with nothing.
    """
    max_unshared = threshold.may_lack(size)
    max_differing = threshold.may_differ(f"{size} - {max_unshared}")
    return f"int({max_unshared} + {max_differing} + if({size} > {LONG_LINE}, 2, 1))"


def count_entries(lines: DataFrame, threshold: JaccardThreshold) -> int:
    """Return the total number of index entries for the lines, based on their ``size``."""
    count_sql = f"sum(least(size, {prefix_length_sql('size', threshold)}))"
    return lines.selectExpr(count_sql).first()[0] or 0


def hot_pair_threshold(n_entries: int, min_threshold: int) -> int:
    """Return the maximum number of entries a pair can have before it is considered hot."""
    return max(min_threshold, n_entries // MAX_HOT_PAIRS)


def split_hot(entries: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split entries into those of hot pairs (more than ``limit`` entries) and the rest.

    Entries are counted by hash bucket first, then by pair only in buckets that exceed the limit.
    """
    bucketed = entries.selectExpr(
        "pair", f"int(pair & {2 * MAX_HOT_PAIRS - 1}) AS slot"
    )
    exceeds_limit = col("count") > limit
    hot_buckets = materialize(bucketed.groupBy("slot").count().filter(exceeds_limit))
    candidates = bucketed.join(broadcast(hot_buckets), "slot", "left_semi")
    hot_pairs = broadcast(
        materialize(candidates.groupBy("pair").count().filter(exceeds_limit))
    )
    return entries.join(hot_pairs, "pair", "left_semi"), entries.join(
        hot_pairs, "pair", "left_anti"
    )


def filter_matchable_entries(
    entries: DataFrame, threshold: JaccardThreshold, max_group_size: int
) -> DataFrame:
    """Keep entries that pass the filters against another entry with the same pair; most don't.

    The semi join stops at the first match, so each near duplicate costs one comparison. A pair is
    flagged ``crowded`` if more than ``max_group_size`` of its entries remain.
    """
    join_condition = expr("x.line_id != y.line_id") & _may_match(threshold)

    def join_batch(batch_id: int) -> DataFrame:
        batch = entries.filter(f"pmod(pair, {SHARES}) = {batch_id}")
        return materialize(
            batch.alias("x").join(
                batch.alias("y").hint("merge"), join_condition, "left_semi"
            )
        )

    matchable = union_by_name(map(join_batch, range(SHARES)))
    large_groups = (
        matchable.groupBy("pair").count().filter(col("count") > max_group_size)
    )
    return lookup(matchable, materialize(large_groups), ["pair"]).withColumn(
        "crowded", isnotnull("count")
    )


def find_candidate_pairs(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ids ``a`` and ``b`` of lines that pass the filters on enough token pairs."""
    min_intact_pairs = (
        f"3 * ({threshold.overlap('x.size', 'y.size')}) - x.size - y.size"
    )
    required_pairs = (
        f"if(least(x.size, y.size) > {LONG_LINE}, least({min_intact_pairs}, 2), 1)"
    )
    return (
        entries.alias("x")
        .join(entries.alias("y"), _may_match(threshold) & expr("x.line_id < y.line_id"))
        .selectExpr("x.line_id AS a", "y.line_id AS b", f"{required_pairs} AS enough")
        .groupBy("a", "b", "enough")
        .count()
        .filter("`count` >= enough")
        .select("a", "b")
    )


def _may_match(threshold: JaccardThreshold) -> Column:
    """Check that ``x`` and ``y`` share a pair and pass the bitmap, length and position filters.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens. Up
    to the second intact pair, all shared tokens but one are followed by a token unique to one line,
    so the overlap before it is at most a third of the tokens that precede it in both lines.
    """
    min_overlap = threshold.overlap("x.size", "y.size")
    hamming_distance = " + ".join(
        f"bit_count(x.{column} ^ y.{column})" for column in BITMAP_COLUMNS
    )
    max_prefix_overlap = (
        "least(x.position, y.position, (x.position + y.position + 1) DIV 3)"
    )
    return expr(
        f"""x.pair = y.pair
        AND {hamming_distance} <= x.size + y.size - 2 * ({min_overlap})
        AND {threshold.lengths_fit("x.size", "y.size")}
        AND {max_prefix_overlap} + least(x.size - x.position, y.size - y.position) >= {min_overlap}"""
    )
