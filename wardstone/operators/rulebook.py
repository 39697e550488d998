"""Flatten the catalog and deployed rules into keyed lookup rows for deciding requests.

Requests far outnumber rules, so preprocessing happens on the rule side: arrays are exploded into
one row per element, and matching a request then takes only an equi-join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, lower

from wardstone.functions import json_values as js
from wardstone.functions import request
from wardstone.functions.facts import Fact, encode_facts
from wardstone.functions.request import Topic
from wardstone.functions.text import is_one_of, recode, sorted_distinct
from wardstone.operators.joins import lookup, union_by_name
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table

TABLE = "full_table_name"

RULEBOOK_TABLES = ("governed_tables", "column_details", "deployed_rules")

USE_RULES = ("permitted_use", "prohibited_use")

# Rule types grouped by family.
FAMILIES = {
    "instructions": ("instruction",),
    "usage_rules": (*USE_RULES, "ai_governance"),
    "transfer_rules": ("transfer",),
    "validation_rules": (
        "column_masking",
        "row_access",
        "ai_restriction",
        "export_review",
    ),
}
DECIDING_RULES = (*FAMILIES["usage_rules"], *FAMILIES["transfer_rules"])

# The four array columns of a transfer rule, keyed by their exploded column names.
ROUTE_LISTS = {
    "operation": "operations",
    "destination_system": "destination_systems",
    "destination_jurisdiction": "destination_jurisdictions",
    "consumer_jurisdiction": "consumer_jurisdictions",
}

ROUTE = ("destination_system", "destination_jurisdiction", "consumer_jurisdiction")

ENFORCED = "enforcement_mode <=> 'enforce'"

# A transfer rule with only the wildcard in every route field is the default for unlisted routes.
WILDCARD = "*"
IS_DEFAULT = " AND ".join(
    f"{ROUTE_LISTS[field]} <=> array('{WILDCARD}')" for field in ROUTE
)
DENIES_BY_DEFAULT = (
    f"rule_type = 'transfer' AND effect = 'deny' AND {ENFORCED} AND {IS_DEFAULT}"
)

# Join key between rules and requests; see ``request.Topic``.
SUBJECT_KEY = (TABLE, "topic", "subject")


def filter_by_type(rules: DataFrame, *rule_types: str) -> DataFrame:
    """Return the rules of the given types."""
    return rules.filter(is_one_of("rule_type", *rule_types))


@cache
def rule_family() -> Column:
    """Map ``rule_type`` to its family, or to null for an unknown type."""
    return recode(
        "rule_type",
        {
            rule_type: family
            for family, types in FAMILIES.items()
            for rule_type in types
        },
    )


def normalize_string_array(
    values: Column | str, convert_case: Callable[[Column], Column]
) -> Column:
    """Return the sorted, distinct, non-null elements of an array after case conversion."""
    return sorted_distinct(F.transform(values, lambda element: convert_case(element)))


def with_settings(rules: DataFrame) -> DataFrame:
    """Parse each rule's ``rule_data`` into ``settings``, ``uses`` and ``allow_training``."""
    return js.with_parsed_json(rules, "settings", "rule_data").select(
        "*", *_settings_columns()
    )


@cache
def _settings_columns() -> tuple[Column, ...]:
    return (
        normalize_string_array(js.get_string_array("settings", "uses"), lower).alias(
            "uses"
        ),
        js.get_boolean("settings", "allowTraining").alias("allow_training"),
    )


def explode_uses(rules: DataFrame) -> DataFrame:
    """Return one row per deployed permitted or prohibited use, with the use as ``use_name``."""
    return with_settings(filter_by_type(rules, *USE_RULES)).withColumn(
        "use_name", explode("uses")
    )


def explode_routes(
    rules: DataFrame, convert_case: Callable[[Column], Column]
) -> DataFrame:
    """Explode each transfer rule's four arrays into one row per distinct combination."""
    explode_exprs = (
        f"explode({array_column}) AS {alias}"
        for alias, array_column in ROUTE_LISTS.items()
    )
    return rules.withColumns(_route_sets(convert_case)).selectExpr("*", *explode_exprs)


@cache
def _route_sets(convert_case: Callable[[Column], Column]) -> dict[str, Column]:
    return {
        name: normalize_string_array(name, convert_case)
        for name in ROUTE_LISTS.values()
    }


def export_routes(rules: DataFrame) -> DataFrame:
    """Return one row per deny or conditional transfer rule, in any mode, and export ``route``."""
    restrictive_rules = filter_by_type(rules, "transfer").filter(
        "effect IN ('deny', 'conditional')"
    )
    is_complete = " AND ".join(f"{field} != ''" for field in ROUTE)
    exports = explode_routes(restrictive_rules, lower).filter(
        f"operation = 'export' AND {is_complete}"
    )
    return exports.withColumn("route", request.route_key(*ROUTE))


def aggregate_route_rules(rules: DataFrame) -> DataFrame:
    """Aggregate enforced transfer rules into one row per table and route.

    ``rule_id`` is the highest-precedence rule: deny first, then highest weight, then lowest id.
    """
    agg_exprs = (
        "any(effect = 'deny') AS route_denied",
        "any(effect = 'conditional') AS route_conditional",
        "any(effect = 'conditional' AND requires_approval IS TRUE) AS requires_approval",
        "any(effect = 'conditional' AND requires_anonymization IS TRUE) AS requires_anonymization",
        "count(*) AS matched_rules",
        "min_by(rule_id, (effect != 'deny', weight IS NULL, -weight, rule_id)) AS rule_id",
    )
    return (
        export_routes(rules.filter(ENFORCED))
        .groupBy(TABLE, "route")
        .agg(*map(expr, agg_exprs))
    )


@dataclass(frozen=True)
class Rulebook:
    """The catalog metadata and rules needed to decide requests."""

    tables: DataFrame
    columns: DataFrame
    usage_rules: DataFrame
    transfer_rules: DataFrame

    @classmethod
    def of(cls, tables: DataFrame, columns: DataFrame, rules: DataFrame) -> Rulebook:
        """Build from rows shaped like ``governed_tables``, ``column_details`` and ``deployed_rules``."""
        usage_rules = with_settings(filter_by_type(rules, *FAMILIES["usage_rules"]))
        return cls(tables, columns, usage_rules, filter_by_type(rules, "transfer"))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Rulebook:
        """Load from the current contents of the three input tables."""
        return cls.of(*(read_table(spark, data_dir, name) for name in RULEBOOK_TABLES))

    @classmethod
    def served(cls, store: TableStore) -> Rulebook:
        """Load from the typed tables written by ``serving_tables_load`` to avoid reparsing JSON."""
        return cls(*(store.table(field.name).read() for field in fields(cls)))

    def about(self, full_table_name: str) -> Rulebook:
        """Filter the rulebook to one table. The predicate is pushed down to the scans."""
        return self._each_part(lambda df: df.filter(col(TABLE) == full_table_name))

    def among(self, tables: DataFrame) -> Rulebook:
        """Filter to the given distinct tables. Settings are parsed only for matching rules."""
        return self._each_part(lambda df: lookup(df, tables, [TABLE], "left_semi"))

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> Rulebook:
        return Rulebook(
            *(transform(getattr(self, field.name)) for field in fields(self))
        )

    def fully_enforced(self) -> Rulebook:
        """Return a copy with every rule's mode set to ``enforce``."""
        mode_override = {"enforcement_mode": lit("enforce")}
        return replace(
            self,
            usage_rules=self.usage_rules.withColumns(mode_override),
            transfer_rules=self.transfer_rules.withColumns(mode_override),
        )

    def with_uses_replaced(self, tables: DataFrame, uses: DataFrame) -> Rulebook:
        """Return a copy with the permitted and prohibited uses of ``tables`` replaced by ``uses``."""
        replaced_keys = tables.select(
            TABLE, explode(lit(list(USE_RULES))).alias("rule_type")
        )
        retained_rules = lookup(
            self.usage_rules,
            replaced_keys.distinct(),
            [TABLE, "rule_type"],
            "left_anti",
        )
        new_rules = uses.select(
            TABLE, "rule_type", "enforcement_mode", array("use_name").alias("uses")
        )
        return replace(self, usage_rules=union_by_name([retained_rules, new_rules]))

    def usage_subjects(self) -> DataFrame:
        """Return one row per usage rule and the ``topic`` and ``subject`` it matches."""
        return self.usage_rules.selectExpr(
            "*",
            f"if(rule_type = 'ai_governance', {Topic.TRAINING}, {Topic.USE}) AS topic",
            """explode(CASE WHEN rule_type != 'ai_governance' THEN uses
                            WHEN NOT allow_training THEN array('') END) AS subject""",
        )

    def route_subjects(self) -> DataFrame:
        """Return one row per transfer rule and the ``topic`` and ``subject`` it matches."""
        routes = export_routes(self.transfer_rules)
        return routes.selectExpr("*", f"{Topic.ROUTE} AS topic", "route AS subject")

    def mask_subjects(self) -> DataFrame:
        """Return two rows per masked column: one keyed by name, one by ``Topic.ALL_COLUMNS``."""
        return self.columns.filter("masking_type IS NOT NULL").selectExpr(
            "*",
            f"stack(2, {Topic.COLUMN}, column_name, {Topic.ALL_COLUMNS}, '') AS (topic, subject)",
        )

    def facts(self) -> DataFrame:
        """Return each entry's ``facts`` by subject, with any ``exempt_roles`` they don't apply to.

        Only enforced rules impose restrictions, but permitted uses count in every mode. Otherwise
        a table under an advisory policy could never be used.
        """
        table_key = (TABLE, f"{Topic.TABLE} AS topic", "'' AS subject")
        enforced_transfers = self.transfer_rules.filter(ENFORCED)
        default_deny_flag = f"if({DENIES_BY_DEFAULT}, {Fact.UNLISTED_ROUTES_DENIED}, 0)"
        routes = self.route_subjects().filter(ENFORCED)
        masks = self.mask_subjects().selectExpr(
            *SUBJECT_KEY,
            f"{Fact.EXPOSING} AS facts",
            "sort_array(exempt_roles) AS exempt_roles",
        )
        return union_by_name(
            [
                self.tables.selectExpr(*table_key, f"{Fact.GOVERNED} AS facts"),
                enforced_transfers.selectExpr(
                    *table_key,
                    f"{Fact.TRANSFERS_LIMITED} | {default_deny_flag} AS facts",
                ),
                self.usage_subjects().select(*SUBJECT_KEY, _usage_facts()),
                routes.select(*SUBJECT_KEY, _route_facts()),
                masks,
            ]
        )


@cache
def _usage_facts() -> Column:
    conditions = {
        Fact.USE_PERMITTED: "rule_type = 'permitted_use'",
        Fact.USE_PROHIBITED: f"rule_type = 'prohibited_use' AND {ENFORCED}",
        Fact.TRAINING_BANNED: f"rule_type = 'ai_governance' AND {ENFORCED}",
    }
    return encode_facts(conditions).alias("facts")


@cache
def _route_facts() -> Column:
    conditions = {
        Fact.ROUTE_DENIED: "effect = 'deny'",
        Fact.ROUTE_CONDITIONAL: "effect = 'conditional'",
        Fact.NEEDS_APPROVAL: "requires_approval",
        Fact.NEEDS_ANONYMIZATION: "requires_anonymization",
    }
    return encode_facts(conditions).alias("facts")
