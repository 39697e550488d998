"""Column-level enforcement: mask or drop the columns flagged in the catalogue.

The catalogue is read while the plan is built, so masking is a plain projection. It needs no join
or shuffle, and the same code works for batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from wardstone.functions import json_values as js
from wardstone.functions.masking import masked
from wardstone.functions.text import TRIM_CHARS, is_true, empty_array_if_null
from wardstone.operators.rulebook import TABLE


class Mask(NamedTuple):
    """The catalogue's masking configuration for one column."""

    masking_type: str
    visible_domain: bool = False
    exempt_roles: Sequence[str] = ()


Masks = Mapping[str, Mask]


def load_masks(columns: DataFrame, full_table_name: str, names: Sequence[str]) -> Masks:
    """Load the masks for the named columns of a table, collecting at most one row per name."""
    by_catalog_name = {name.upper(): name for name in names}
    is_requested = (col(TABLE) == full_table_name) & col("column_name").isin(
        *by_catalog_name
    )
    masked_columns = columns.filter(is_requested & isnotnull("masking_type"))
    mask_configs = js.with_parsed_json(
        masked_columns, "settings", "masking_config"
    ).select(
        "column_name",
        "masking_type",
        is_true(js.get_boolean("settings", "visible_domain")),
        empty_array_if_null("exempt_roles"),
    )
    return {
        by_catalog_name[name]: Mask(*fields) for name, *fields in mask_configs.collect()
    }


def filter_masks_for_role(masks: Masks, role: str | None) -> Masks:
    """Return the masks that ``role`` is not exempt from, or all masks if it is ``None``."""
    if role is None:
        return masks
    role = role.strip(TRIM_CHARS).upper()
    return {name: mask for name, mask in masks.items() if role not in mask.exempt_roles}


def mask_rows(df: DataFrame, masks: Masks, role: str | None) -> DataFrame:
    """Apply the masks for ``role``. Only string columns can be masked."""
    string_columns = {name for name, data_type in df.dtypes if data_type == "string"}
    return df.withColumns(
        {
            name: masked(name, mask.masking_type, visible_domain=mask.visible_domain)
            for name, mask in filter_masks_for_role(masks, role).items()
            if name in string_columns
        }
    )


def drop_masked_columns(df: DataFrame, masks: Masks) -> DataFrame:
    """Drop every column that has a mask. Column pruning means they are never read."""
    return df.drop(*masks)


def visible(names: Sequence[str], masks: Masks, role: str | None) -> list[str]:
    """Return the column names that are not masked for ``role``."""
    role_masks = filter_masks_for_role(masks, role)
    return [name for name in names if name not in role_masks]


def rollup_by_allowed_keys(
    df: DataFrame,
    requested_keys: Sequence[str],
    allowed_keys: Sequence[str],
    measure: str,
) -> DataFrame:
    """Sum ``measure`` by the allowed keys. The rest are null and listed in ``dropped_columns``."""
    dropped_keys = [key for key in requested_keys if key not in allowed_keys]
    null_columns = {
        key: lit(None).cast(df.schema[key].dataType) for key in dropped_keys
    }
    return (
        df.groupBy(*allowed_keys, lit(",".join(dropped_keys)).alias("dropped_columns"))
        .agg(F.sum(measure).alias(measure))
        .withColumns(null_columns)
    )
