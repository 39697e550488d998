"""As-of join: find the version that was valid at a given time, using equi-joins only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    coalesce,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from wardstone.functions.text import ColumnOrName, first_match
from wardstone.functions.times import date_of, epoch_seconds, seconds_between
from wardstone.operators.joins import lookup
from wardstone.sources.store import stage

# Time bucket widths in seconds: one minute, four hours, forty days, and effectively unbounded.
BUCKET_WIDTHS = (60, 60 * 240, 60 * 240**2, 2**62)


def with_valid_to(
    versions: DataFrame, key_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add ``valid_to``: the ``valid_from`` of the key's next version, or null for the latest.

    When versions share a ``valid_from``, only the one with the greatest ``tiebreak_col`` takes
    effect and is returned. To avoid sorting a key's full history in one task, versions are sorted
    within each day, and only each day's first and last are then sorted across days.
    """
    order_cols = ("valid_from", tiebreak_col)
    day = date_of("valid_from")
    daily_window = Window.partitionBy(*key_cols, day).orderBy(*order_cols)
    with_neighbors = versions.withColumns(
        {
            "_previous": lag("valid_from").over(daily_window),
            "_next": lead("valid_from").over(daily_window),
        }
    )
    interior_row_day = when(expr("_previous IS NOT NULL AND _next IS NOT NULL"), day)
    cross_day_window = Window.partitionBy(*key_cols, interior_row_day).orderBy(
        *order_cols
    )
    return (
        with_neighbors.withColumn(
            "valid_to", coalesce("_next", lead("valid_from").over(cross_day_window))
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
        .drop("_previous", "_next")
    )


def join_as_of(
    df: DataFrame, time_col: str, versions: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join rows to versions with the same key where ``valid_from <= time_col < valid_to``.

    Each version is assigned to the one or two time buckets it overlaps, using the smallest bucket
    width that exceeds its duration. Each row probes its own bucket at every width whose versions
    span its timestamp, usually just one. A row is therefore compared with a bounded number of
    versions per version history, however long that history is. The versions are staged so that the
    join is planned with accurate size statistics.
    """
    *finite_widths, max_width = BUCKET_WIDTHS
    duration = seconds_between("valid_from", "valid_to")
    buckets = sequence(_slot("valid_from"), _slot(coalesce("valid_to", "valid_from")))
    width = first_match(
        ((duration < width, width) for width in finite_widths), max_width
    )
    bucketed = stage(
        versions.withColumn("_width", width).withColumn("_slot", explode(buckets))
    )
    probes = df.withColumn(
        "_width", explode(_candidate_bucket_widths(time_col, bucketed))
    )
    probes = probes.withColumn("_slot", _slot(time_col))
    return (
        lookup(probes, bucketed, [*on, "_width", "_slot"], "inner")
        .filter(
            f"valid_from <= {time_col} AND (valid_to IS NULL OR {time_col} < valid_to)"
        )
        .drop("_width", "_slot")
    )


def _candidate_bucket_widths(time_col: str, bucketed: DataFrame) -> Column:
    """Return the bucket widths that may match a timestamp, using at most two ranges per width."""
    time_ranges = bucketed.groupBy("_width", isnull("valid_to")).agg(
        F.min(epoch_seconds("valid_from")), F.max(epoch_seconds("valid_to"))
    )
    candidates = (
        when(
            epoch_seconds(time_col).between(
                start, BUCKET_WIDTHS[-1] if is_open else end
            ),
            width,
        )
        for width, is_open, start, end in time_ranges.collect()
    )
    return array_except(array(*candidates), array(lit(None))).cast("array<bigint>")


def _slot(time_col: ColumnOrName) -> Column:
    return call_function("div", epoch_seconds(time_col), "_width")
