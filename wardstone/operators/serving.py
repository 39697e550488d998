"""Serving tables: typed copies of the catalog and rules for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardstone.functions import json_values as js
from wardstone.functions.text import is_null_or_empty_array, is_true, join_with_commas
from wardstone.operators import policies
from wardstone.operators.joins import lookup, union_by_name
from wardstone.operators.rulebook import (
    FAMILIES,
    ROUTE_LISTS,
    TABLE,
    rule_family,
    explode_uses,
    filter_by_type,
    with_settings,
)

REJECTED = "rejected"

_RULE_KEY = ("rule_id", TABLE, "rule_type")
_COMMON_RULE_COLUMNS = (
    *_RULE_KEY,
    "policy_id",
    "enforcement_mode",
    "priority",
    "weight",
    "instruction_id",
)
_MEANING_COLUMNS = (
    "steward",
    "purpose",
    "definitions",
    "lineage_sources",
    "lineage_transformations",
    "lineage_dependents",
    "retention_period",
    "retention_trigger",
    "retention_action",
)


def build_catalog_tables(tables: DataFrame, columns: DataFrame) -> dict[str, DataFrame]:
    """Build the three catalog serving tables, keyed by name."""
    typed_columns = js.with_parsed_json(
        columns, "settings", "masking_config"
    ).withColumn("visible_domain", js.get_boolean("settings", "visible_domain"))
    return {
        "tables": tables.drop(*_MEANING_COLUMNS),
        "columns": typed_columns.drop("settings"),
        "meaning": tables.select(TABLE, "owner", "domain", *_MEANING_COLUMNS),
    }


def with_target(rules: DataFrame) -> DataFrame:
    """Add each rule's parsed settings and ``target`` serving table.

    A rule is rejected if its type is unknown or its settings are not a JSON object. Transfer
    rules have no settings, so they skip the JSON check.
    """
    has_valid_settings = (col("rule_type") == "transfer") | js.is_object("settings")
    target = coalesce(when(has_valid_settings, rule_family()), lit(REJECTED))
    return with_settings(rules).withColumn("target", target)


def build_rule_tables(rules: DataFrame) -> dict[str, DataFrame]:
    """Build the four rule serving tables and the table of rejected rules, keyed by target."""
    target_columns = {
        "instructions": ("title", "description", expr("rule_data AS parameters")),
        "usage_rules": (
            js.get_string("settings", "effect").alias("effect"),
            "uses",
            "allow_training",
            js.get_boolean("settings", "allowInference").alias("allow_inference"),
            js.get_string("settings", "scope.level").alias("scope_level"),
            js.get_string_array("settings", "scope.columns").alias("scope_columns"),
        ),
        "transfer_rules": (
            "effect",
            *ROUTE_LISTS.values(),
            "requires_approval",
            "requires_anonymization",
        ),
        "validation_rules": (
            js.get_string_array("settings", "columns").alias("masked_columns"),
            js.get_string("settings", "type").alias("masking_type"),
            js.get_string("settings", "filter").alias("row_filter"),
            js.get_string("settings", "purpose").alias("purpose"),
            js.get_string("settings", "scope").alias("restricted_scope"),
            js.get_boolean("settings", "requires_approval").alias("requires_approval"),
            js.get_boolean("settings", "requires_anonymization").alias(
                "requires_anonymization"
            ),
        ),
        REJECTED: ("rule_data",),
    }

    def filter_by_target(target: str) -> DataFrame:
        candidates = (
            rules if target == REJECTED else filter_by_type(rules, *FAMILIES[target])
        )
        return with_target(candidates).filter(col("target") == target)

    return {
        name: filter_by_target(name).select(*_COMMON_RULE_COLUMNS, *cols)
        for name, cols in target_columns.items()
    }


def build_rule_overview(rule_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables from ``build_rule_tables`` and select the main decision settings."""
    return union_by_name(
        df.withColumn("target", lit(name)) for name, df in rule_tables.items()
    ).select(
        *_RULE_KEY,
        "target",
        "effect",
        when(~is_null_or_empty_array("uses"), join_with_commas("uses")).alias("uses"),
        "allow_training",
        "allow_inference",
        "requires_approval",
    )


def deployed_uses(rules: DataFrame) -> DataFrame:
    """Build the initial ``uses`` table from the deployed rules."""
    uses = explode_uses(rules).select(*policies.USE_FIELDS).distinct()
    return uses.withColumn("origin", lit("kept"))


def reload_uses(stored_uses: DataFrame, current_policies: DataFrame) -> DataFrame:
    """Rebuild uses from ``current_policies`` for the tables they select, retaining all others."""
    reloaded_tables = (
        policies.explode_policy_tables(current_policies).select(TABLE).distinct()
    )
    retained_uses = lookup(
        stored_uses, reloaded_tables, [TABLE], "left_anti"
    ).withColumn("origin", lit("kept"))
    return retained_uses.unionByName(
        policies.usage_rules(current_policies).withColumn("origin", lit("reloaded"))
    )


def exclude_tables(df: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Filter out catalog, rule or reply rows that reference any of the named tables."""
    if TABLE in df.columns:
        return df.filter(~is_true(col(TABLE).isin(*table_names)))
    is_excluded = js.get_string("reply", "data.table_name").isin(*table_names)
    return (
        js.with_parsed_json(df, "reply", "body")
        .filter(~is_true(is_excluded))
        .drop("reply")
    )
