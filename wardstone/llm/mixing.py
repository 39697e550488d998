"""Weighted mixing of sources into shuffled shards, using only native Spark expressions.

Each source's documents are concatenated in random order and split into blocks with equal word
counts. The source's target is converted to an exact block quota. A binary tree distributes the
quotas of all sources across the shards with one multivariate hypergeometric draw per node, which
gives the same distribution as a global shuffle of the blocks. Each shard then takes its own range
of each source's permuted blocks and is shuffled locally.

Planning uses only document sizes; texts are not shuffled until the plan is applied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    transform,
    xxhash64,
)

from wardstone.llm.columns import make_struct, words
from wardstone.llm.frames import (
    KEY,
    nest_with_key,
    add_running_totals,
    materialize,
    unnest_row,
)
from wardstone.llm.hypergeometric import count_marked_before
from wardstone.operators.joins import lookup

# Uniquely identifies a row, even among exact duplicates.
_ROW_KEY = [*KEY, "copy"]
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_STRIDE = 2**31 - 1
_LEVELS_PER_SHUFFLE = 6
_ORDER_BUCKET_BITS = 12


@dataclass(frozen=True)
class Sharding:
    """Shard sizing options.

    The shard count is the smallest power of two satisfying ``min_shards`` and ``max_shard_words``.
    """

    min_shards: int = 64
    max_shard_words: int = 1 << 25
    blocks_per_shard: int = 64

    def depth(self, total_words: int) -> int:
        """Return the number of levels in the splitting tree."""
        num_shards = max(self.min_shards, math.ceil(total_words / self.max_shard_words))
        return (num_shards - 1).bit_length()


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for ``docs``.

    ``sizes`` has one row per input row. ``targets`` has each ``source`` with its ``source_size``
    and ``target``. ``draws`` has one row for each time a document is sampled, with its ``epoch``,
    its destination ``shard`` and the number of ``words`` used.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Report how much of each input row the plan uses.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled),
        ``source`` and the comma-separated ``shards`` that the row is assigned to.
        """
        shards = sort_array(collect_list("shard")).cast("array<string>")
        draw_totals = self.draws.groupBy(*_ROW_KEY).agg(
            F.sum("words").alias("taken"), array_join(shards, ",").alias("shards")
        )
        row_usage = self.sizes.join(draw_totals, _ROW_KEY, "left").fillna(
            {"taken": 0, "shards": ""}
        )
        return lookup(
            row_usage, self.targets, ["source"], "inner", nulls_match=True
        ).select("doc_id", "size", "source_size", "target", "taken", "source", "shards")

    def documents(self) -> DataFrame:
        """Return the sampled rows with ``shard`` and ``epoch``, partitioned by shard and shuffled.

        Texts are never truncated. The one partially sampled document per source is returned in full
        if at least half of it is sampled or if it is the source's only draw, and dropped otherwise.
        """
        distinct_rows = nest_with_key(self.docs).select(*KEY, "row").dropDuplicates(KEY)
        retained_draws = self.draws.filter("2 * words >= size OR epoch + start = 0")
        shuffled = (
            distinct_rows.join(retained_draws.select(*_ROW_KEY, "epoch", "shard"), KEY)
            .repartition("shard")
            .sortWithinPartitions("shard", xxhash64(lit(self.seed), "epoch", *_ROW_KEY))
        )
        return unnest_row(shuffled, shard=col("shard"), epoch=col("epoch"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select(col("source").cast("string").alias("source")).distinct()
    return sources.withColumn(
        "weight", get(lit(list(cycle)), source_index % len(cycle))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    sharding: Sharding = Sharding(),
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using the ``weight`` of each ``source``.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    to the other sources by weight. Each source contributes exactly its target, rounded to a whole
    word, and no document is repeated until every document in its source has been sampled.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Texts without words are never sampled. Duplicate
    rows count separately. The plan depends only on the rows and the seed, not on row order or
    partitioning.
    """
    sizes = materialize(_compute_document_sizes(docs))
    targets = materialize(_compute_targets(sizes, weights, share, max_repeats))
    total_words = targets.agg(F.sum("quota")).first()[0] or 0
    depth = sharding.depth(total_words)
    block_words = max(1, math.ceil(total_words / (sharding.blocks_per_shard << depth)))

    blocks = _draw_blocks(
        _split_nodes(_block_quotas(targets, block_words), depth, seed), seed
    )
    doc_offsets = _assign_start_offsets(sizes, seed).withColumn(
        "block", expr(f"start DIV {block_words}")
    )
    draws = (
        lookup(doc_offsets, blocks, ["source", "block"], "inner", nulls_match=True)
        .withColumn("words", expr("least(size, epoch_words - start)"))
        .filter("words > 0")
        .select(
            *_ROW_KEY, "doc_id", "source", "size", "start", "epoch", "shard", "words"
        )
    )
    return MixPlan(docs, sizes, targets.drop("quota"), materialize(draws), seed)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    source = col("row.source").cast("string").alias("source")
    size = F.size(words(col("text"))).cast("long").alias("size")
    copy_counts = nest_with_key(docs).groupBy(*KEY, "doc_id", source, size).count()
    return copy_counts.withColumn("copy", expr("explode(sequence(1L, `count`))")).drop(
        "count"
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute word targets by closed-form water-filling over one row per source.

    Sources reach their caps in ascending order of cap / weight. Treating each prefix of that order
    as capped gives a level, in words per unit of weight, for the rest. The maximum level is used.
    """
    weighted_sources = lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy(col("source").cast("string").alias("source"))
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
        .filter("weight > 0"),
        ["source"],
        nulls_match=True,
    )
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    global_window = Window.partitionBy()
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = (
        share * F.sum("source_size").over(global_window) - capped_words
    ) / uncapped_weight
    target = least(cap, coalesce(weight * F.max("level").over(global_window), lit(0.0)))
    return (
        weighted_sources.withColumn("level", level)
        .select("source", "source_size", target.alias("target"))
        .withColumn("quota", least(F.round("target").cast("long"), floor(cap)))
    )


def _block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Build the root node, giving each source a range ``[low, high)`` of its ``node_size`` blocks."""
    block_count_sql = f"({{}} + {block_words - 1}) DIV {block_words}".format
    quotas = targets.filter("quota > 0").selectExpr(
        "source",
        "source_size",
        "quota",
        f"{block_count_sql('source_size')} AS epoch_blocks",
        f"quota DIV source_size * epoch_blocks + {block_count_sql('quota % source_size')} AS blocks",
    )
    return quotas.selectExpr(
        "*",
        "sum(blocks) OVER (ORDER BY source) - blocks AS low",
        "sum(blocks) OVER (ORDER BY source) AS high",
        "sum(blocks) OVER () AS node_size",
        "1L AS node",
        "0L AS first_draw",
    )


def _split_nodes(nodes: DataFrame, depth: int, seed: int) -> DataFrame:
    """Split each node in half ``depth`` times, assigning a source's earlier draws to the left child."""
    node = col("node")
    size = col("node_size")
    first_draw = col("first_draw")
    low, high = col("low"), col("high")
    left_size = shiftright(size, 1)
    salt = xxhash64(lit(seed), node)
    left_bounds = transform(
        array(low, high),
        lambda bound: count_marked_before(bound, size, left_size, salt),
    )
    left_low = col("going_left")[0]
    left_high = col("going_left")[1]
    children = array(
        make_struct(
            node=2 * node,
            node_size=left_size,
            low=left_low,
            high=left_high,
            first_draw=first_draw,
        ),
        make_struct(
            node=2 * node + 1,
            node_size=size - left_size,
            low=low - left_low,
            high=high - left_high,
            first_draw=first_draw + left_high - left_low,
        ),
    )
    passthrough_columns = ["source", "source_size", "quota", "epoch_blocks", "blocks"]
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    for level in range(depth):
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(parallelism, "source", "node")
        with_bounds = nodes.withColumn("going_left", explode(array(left_bounds)))
        nodes = with_bounds.select(*passthrough_columns, inline(children)).filter(
            "high > low"
        )
    return nodes.withColumn("shard", node - (1 << depth))


def _draw_blocks(leaves: DataFrame, seed: int) -> DataFrame:
    """Return each draw's ``source``, ``block``, ``epoch``, ``shard`` and its epoch's word quota."""
    return (
        leaves.selectExpr(
            "*", "explode(sequence(first_draw, first_draw + high - low - 1)) AS draw"
        )
        .selectExpr(
            "*",
            "draw DIV epoch_blocks AS epoch",
            f"draw % epoch_blocks * {_STRIDE} + hash({seed}, source, epoch) AS permuted",
        )
        .selectExpr(
            "source",
            "pmod(permuted, least(epoch_blocks, blocks - epoch * epoch_blocks)) AS block",
            "epoch",
            "shard",
            "least(source_size, quota - epoch * source_size) AS epoch_words",
        )
    )


def _assign_start_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents randomly and add ``start``, the word offset within the source."""
    sort_key = xxhash64(lit(seed), *_ROW_KEY)
    end_offsets = add_running_totals(
        sizes.filter("size > 0"),
        {"end": "size"},
        within=["source"],
        bucket=shiftright(sort_key, 64 - _ORDER_BUCKET_BITS),
        order=[sort_key, *_ROW_KEY],
    )
    return end_offsets.withColumn("start", col("end") - col("size"))
