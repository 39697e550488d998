"""Row-level security: restrict a viewer to rows in their allowed regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from wardstone.functions import json_values as js
from wardstone.functions.text import is_true
from wardstone.operators.rulebook import ENFORCED, TABLE, filter_by_type, with_settings

# Modes for handling rows outside the viewer's regions.
DROP = "drop"
FLAG = "flag"


def load_row_access_modes(
    rules: DataFrame, full_table_names: Sequence[str]
) -> dict[str, str]:
    """Return ``DROP`` or ``FLAG`` for each named table that has a regional row-access rule."""
    regional_rules = with_settings(
        filter_by_type(rules, "row_access").filter(col(TABLE).isin(*full_table_names))
    ).filter(js.get_string("settings", "filter") == "REGION")
    mode = expr(f"if(any({ENFORCED}), '{DROP}', '{FLAG}')")
    return dict(regional_rules.groupBy(TABLE).agg(mode).collect())


def restrict_rows(df: DataFrame, mode: str | None, regions: Sequence[str]) -> DataFrame:
    """Return rows visible to a viewer of ``regions``, with ``flagged``. Null regions never match."""
    in_region = col("region").isin(*regions)
    if mode == FLAG:
        return df.withColumn("flagged", ~is_true(in_region))
    visible_df = df.filter(in_region) if mode == DROP else df
    return visible_df.withColumn("flagged", lit(False))


def count_restricted_rows(
    df: DataFrame, mode: str | None, regions: Sequence[str]
) -> DataFrame:
    """Return one row with the total row count and the counts ``restrict_rows`` drops and flags."""
    out_of_region_count = count_if(~is_true(col("region").isin(*regions)))
    zero = lit(0).cast("bigint")
    return df.agg(
        count("*").alias("rows"),
        (out_of_region_count if mode == DROP else zero).alias("dropped"),
        (out_of_region_count if mode == FLAG else zero).alias("flagged"),
    )
