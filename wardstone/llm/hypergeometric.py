"""Hypergeometric sampling as Spark expressions, seeded by hashes so reruns are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from wardstone.llm.columns import let, make_struct

# Tail cutoff in standard deviations from the mean. Probabilities beyond it are below double precision.
TAIL = 9


def hypergeometric(size: Column, marked: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of ``marked`` items in ``draws`` draws without replacement from ``size``.

    A single pass over the possible outcomes derives each weight from the previous one and selects
    an outcome by weighted reservoir sampling.
    """
    mean = marked / size * draws
    max_deviation = TAIL * (sqrt(mean * (1 - marked / size) * (1 - draws / size)) + 1)
    low = greatest(lit(0), marked + draws - size, floor(mean - max_deviation))
    high = least(marked, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total_weight = state.total + state.weight
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / 2.0**53
        weight_factor = (marked - outcome) / (outcome + 1) * (draws - outcome)
        return make_struct(
            weight=state.weight * weight_factor / (size - marked - draws + outcome + 1),
            total=total_weight,
            kept=when(uniform * total_weight < state.weight, outcome).otherwise(
                state.kept
            ),
        )

    initial_state = make_struct(weight=lit(1.0), total=lit(0.0), kept=low)
    return aggregate(sequence(low, high), initial_state, update_reservoir).kept


def count_marked_before(
    position: Column, size: Column, marked: Column, seed: Column
) -> Column:
    """Count how many of ``marked`` random positions out of ``size`` precede ``position``.

    The range is bisected until the position is reached, with one draw per split to divide the marked
    positions between the halves. Draws depend only on the seed and the range, so rows with the same
    seed see the same marked positions. The counts between successive positions therefore form one
    multivariate hypergeometric sample, which rows compute independently without a shuffle.
    """

    def bisect_range(state: Column, _: Column) -> Column:
        half = shiftright(state["size"], 1)

        def select_half(lower_marked: Column) -> Column:
            lower = make_struct(
                start=state.start, size=half, marked=lower_marked, before=state.before
            )
            upper = make_struct(
                start=state.start + half,
                size=state["size"] - half,
                marked=state.marked - lower_marked,
                before=state.before + lower_marked,
            )
            return when(position < state.start + half, lower).otherwise(upper)

        range_seed = xxhash64(seed, state.start, state["size"])
        lower_marked = hypergeometric(state["size"], state.marked, half, range_seed)
        in_range = (state.start < position) & (position < state.start + state["size"])
        return when(in_range, let(lower_marked, select_half)).otherwise(state)

    zero = lit(0).cast("long")
    return aggregate(
        sequence(lit(0), length(F.bin(size))),
        make_struct(start=zero, size=size, marked=marked, before=zero),
        bisect_range,
        lambda state: state.before
        + when(position > state.start, state.marked).otherwise(0),
    )
