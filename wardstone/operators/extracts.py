"""Recurring extracts and rollups of a governed table, validated before they run."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardstone.operators.joins import union_by_name
from wardstone.operators.masking import Masks, mask_rows
from wardstone.operators.query_log import column_access
from wardstone.operators.rulebook import ENFORCED, TABLE, explode_uses, filter_by_type
from wardstone.sources.tables import create_literal_df


class Extract(NamedTuple):
    """An extract definition: intended use, row filter and selected columns."""

    intended_use: str
    condition: str
    columns: Sequence[str]


def find_prohibited_extracts(
    extracts: Mapping[str, Extract], rules: DataFrame, table_name: str
) -> list[str]:
    """Return the names of extracts whose intended use is prohibited by an enforced table rule."""
    table_rules = (
        filter_by_type(rules, "prohibited_use")
        .filter(col(TABLE) == table_name)
        .filter(ENFORCED)
    )
    is_requested_use = col("use_name").isin(
        *(extract.intended_use for extract in extracts.values())
    )
    matched_uses = (
        explode_uses(table_rules).filter(is_requested_use).select("use_name").distinct()
    )
    prohibited_uses = {use for (use,) in matched_uses.collect()}
    return [
        name
        for name, extract in extracts.items()
        if extract.intended_use in prohibited_uses
    ]


def extract_all(
    df: DataFrame,
    extracts: Mapping[str, Extract],
    blocked: Collection[str],
    masks: Masks,
    role: str | None,
) -> DataFrame:
    """Union all unblocked extracts, labeled by ``extract_name``. Filters run before masking."""
    extracted = union_by_name(
        mask_rows(
            df.filter("false" if name in blocked else extract.condition), masks, role
        )
        .select(*extract.columns)
        .withColumn("extract_name", lit(name))
        for name, extract in extracts.items()
    )
    return extracted.select(
        "extract_name", *(c for c in df.columns if c in extracted.columns)
    )


def validate_grouping_keys(
    columns: DataFrame, table_name: str, keys_by_role: Mapping[str, Sequence[str]]
) -> None:
    """Audit each role's grouping keys as a SQL query, and raise if any is masked for that role."""
    statements = (
        {"actor_role": role, "sql_text": f"SELECT {', '.join(keys)} FROM {table_name}"}
        for role, keys in keys_by_role.items()
    )
    queries = create_literal_df(
        columns.sparkSession, statements, "actor_role string, sql_text string"
    )
    access = column_access(
        queries, columns.filter(col(TABLE) == table_name), ["actor_role"]
    )
    if not access.filter("is_exposed").isEmpty():
        raise RuntimeError("A revised rollup still groups by a masked column.")
