"""Flatten parsed policy documents into per-table rows and diff them against deployed rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    sort_array,
    upper,
)
from pyspark.sql.types import StructType

from wardstone.functions.text import join_with_commas, sorted_distinct
from wardstone.operators.joins import latest_per_key, lookup, union_by_name
from wardstone.operators.rulebook import (
    WILDCARD,
    IS_DEFAULT,
    ROUTE,
    ROUTE_LISTS,
    TABLE,
    explode_routes,
    explode_uses,
    filter_by_type,
    normalize_string_array,
)
from wardstone.sources.policy_documents import VALID_POLICY_FILTER
from wardstone.sources.schemas import SCHEMAS

USE_FIELDS = (TABLE, "policy_id", "rule_type", "use_name", "enforcement_mode")

# Field path of each per-table setting, relative to ``spec``.
SETTING_PATHS = {
    "priority": "priority",
    "sensitivity": "classification.sensitivity",
    "masking_type": "accessControl.masking.type",
    "show_first": "accessControl.masking.config.showFirst",
    "show_last": "accessControl.masking.config.showLast",
    "mask_char": "accessControl.masking.config.maskChar",
    "exempt_roles": "accessControl.masking.exemptRoles",
    "allow_training": "meaningLayer.aiGovernance.allowTraining",
    "owner": "meaningLayer.businessContext.owner",
    "steward": "meaningLayer.businessContext.steward",
    "retention_period": "meaningLayer.retention.period",
    "retention_action": "meaningLayer.retention.action",
    "lineage_sources": "meaningLayer.lineage.sources",
}

# Rule type -> (field that must be non-null to emit the rule, named_struct args for its settings).
_MEANING_PATH = "spec.meaningLayer"
_MASKING_TYPE_PATH = "spec.accessControl.masking.type"
RULE_SOURCES = {
    "instruction": ("policy_id", "'version', version"),
    "permitted_use": (
        f"{_MEANING_PATH}.permittedUses",
        f"'uses', {_MEANING_PATH}.permittedUses, 'effect', 'allow'",
    ),
    "prohibited_use": (
        f"{_MEANING_PATH}.prohibitedUses",
        f"'uses', {_MEANING_PATH}.prohibitedUses, 'effect', 'deny'",
    ),
    "ai_governance": (
        f"{_MEANING_PATH}.aiGovernance",
        f"'allowTraining', {_MEANING_PATH}.aiGovernance.allowTraining,"
        f" 'allowInference', {_MEANING_PATH}.aiGovernance.allowInference",
    ),
    "column_masking": (
        "spec.accessControl.masking",
        "'columns', coalesce(personal_columns, array()),"
        f" 'type', if({_MASKING_TYPE_PATH} = 'partial', 'partial_mask', {_MASKING_TYPE_PATH})",
    ),
}

# Map a policy's priority (roughly 40 to 160) to a deployed rule's priority label and weight.
_PRIORITY = """CASE WHEN spec.priority >= 120 THEN 'critical' WHEN spec.priority >= 100 THEN 'high'
                    ELSE 'medium' END"""
_WEIGHT = "0.40 + (least(greatest(spec.priority, 40), 160) - 40) * 0.55 / 120"


def current_policies(parsed: DataFrame) -> DataFrame:
    """Return the latest valid file for each policy, ignoring any newer invalid files."""
    return latest_per_key(
        parsed.filter(VALID_POLICY_FILTER), ["policy_id"], ["committed_at", "file_id"]
    )


def with_is_current(parsed: DataFrame, current: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag that is true for files present in ``current``."""
    flagged = lookup(
        parsed, current.selectExpr("file_id", "true AS is_current"), ["file_id"]
    )
    return flagged.fillna(False, ["is_current"])


def explode_policy_tables(policies: DataFrame) -> DataFrame:
    """Return one row per policy and target table."""
    return policies.withColumn(TABLE, explode("tables")).drop("tables")


def usage_rules(policies: DataFrame) -> DataFrame:
    """Return one row per policy, table and permitted or prohibited use."""
    use_lists = policies.selectExpr(
        "policy_id",
        "tables",
        "spec.enforcementMode AS enforcement_mode",
        """stack(2, 'permitted_use', spec.meaningLayer.permittedUses,
                    'prohibited_use', spec.meaningLayer.prohibitedUses) AS (rule_type, uses)""",
    )
    uses = use_lists.withColumn(
        "use_name", explode(normalize_string_array("uses", lower))
    )
    return explode_policy_tables(uses).select(
        "policy_id", TABLE, "rule_type", "use_name", "enforcement_mode"
    )


def transfer_rules(policies: DataFrame) -> DataFrame:
    """Return one row per policy, table, transfer rule and route that the rule covers."""
    return explode_policy_tables(
        explode_routes(_explicit_transfers(policies), upper)
    ).select(
        "policy_id",
        TABLE,
        "rule_no",
        *ROUTE_LISTS,
        "rule_name",
        "effect",
        "default_effect",
        "requires_approval",
        "requires_anonymization",
    )


def table_settings(policies: DataFrame) -> DataFrame:
    """Return classification, masking, ownership and retention settings per policy and table."""
    settings = explode_policy_tables(policies).selectExpr(
        "policy_id",
        TABLE,
        *(f"spec.{path} AS {name}" for name, path in SETTING_PATHS.items()),
    )
    array_columns = ("exempt_roles", "lineage_sources")
    return settings.withColumns(
        {name: join_with_commas(sorted_distinct(name)) for name in array_columns}
    )


def build_deployable_rules(policies: DataFrame, columns: DataFrame) -> DataFrame:
    """Convert policies to the ``deployed_rules`` schema for use in a ``Rulebook``.

    For each target table, a policy produces one instruction plus its configured rules. Masking
    applies to the table's ``columns`` that are PII or already masked. A default effect other than
    ``allow`` becomes a catch-all transfer rule that denies unlisted routes, unless the effect is
    ``conditional``. IDs are deterministic hashes of policy, table, rule type and rule number.
    """
    stack_args = ", ".join(
        f"'{rule_type}', nvl2({required_field}, to_json(named_struct({struct_args})), NULL)"
        for rule_type, (required_field, struct_args) in RULE_SOURCES.items()
    )
    sensitive_columns = (
        columns.filter("is_pii OR masking_type IS NOT NULL")
        .groupBy(TABLE)
        .agg(sort_array(collect_set("column_name")).alias("personal_columns"))
    )
    section_rules = (
        lookup(explode_policy_tables(policies), sensitive_columns, [TABLE])
        .selectExpr(
            "*", f"stack({len(RULE_SOURCES)}, {stack_args}) AS (rule_type, rule_data)"
        )
        .filter("rule_data IS NOT NULL")
    )
    transfers = explode_policy_tables(
        union_by_name([_explicit_transfers(policies), _default_transfers(policies)])
    )

    def build_rule_id_expr(rule_type: str, rule_no: str) -> str:
        natural_key = (
            f"to_json(array(policy_id, {TABLE}, {rule_type}, string({rule_no})))"
        )
        return f"'rl-' || left(sha2({natural_key}, 256), 32)"

    instruction_id_expr = build_rule_id_expr("'instruction'", "NULL")
    column_exprs = {
        "rule_id": build_rule_id_expr("rule_type", "rule_no"),
        "instruction_id": f"if(rule_type = 'instruction', NULL, {instruction_id_expr})",
        "enforcement_mode": "spec.enforcementMode",
        "priority": _PRIORITY,
        "weight": f"CAST({_WEIGHT} AS decimal(4,2))",
        "title": "if(rule_type = 'instruction', policy_id, NULL)",
        "description": "if(rule_type = 'instruction', metadata.description, NULL)",
    }
    return (
        union_by_name(
            [section_rules, transfers.withColumn("rule_type", lit("transfer"))]
        )
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .select(*StructType.fromDDL(SCHEMAS["deployed_rules"]).names)
    )


def diff_deployed_rules(policies: DataFrame, rules: DataFrame) -> DataFrame:
    """Return uses and routes found only in the policy documents or only in the deployed rules.

    The symmetric difference is computed in a single aggregation over the union of both sides.
    """
    policy_facts = _union_facts(usage_rules(policies), transfer_rules(policies))
    explicit_transfers = filter_by_type(rules, "transfer").filter(f"NOT ({IS_DEFAULT})")
    deployed_facts = _union_facts(
        explode_uses(rules), explode_routes(explicit_transfers, upper)
    )
    return (
        union_by_name(
            [policy_facts.withColumn("documented", lit(True)), deployed_facts]
        )
        .groupBy(*deployed_facts.columns)
        .agg(F.expr("count(documented) AS in_documents"), count("*").alias("in_all"))
        .filter("in_documents IN (0, in_all)")
        .selectExpr(
            *deployed_facts.columns,
            "if(in_documents = 0, 'deployed_only', 'policy_only') AS side",
        )
    )


def _explicit_transfers(policies: DataFrame) -> DataFrame:
    """Return one row per policy and transfer rule, using the ``deployed_rules`` column names."""
    explode_expr = "posexplode(spec.transferGovernance.rules) AS (position, rule)"
    return policies.selectExpr("*", explode_expr).selectExpr(
        *policies.columns,
        "spec.transferGovernance.defaultEffect AS default_effect",
        "position + 1 AS rule_no",
        "rule.id AS rule_name",
        "rule.effect",
        "rule.operations",
        "rule.destinationSystems AS destination_systems",
        "rule.destinationJurisdictions AS destination_jurisdictions",
        "rule.consumerJurisdictions AS consumer_jurisdictions",
        "rule.requiresApproval IS TRUE AS requires_approval",
        "rule.requiresAnonymization IS TRUE AS requires_anonymization",
    )


def _default_transfers(policies: DataFrame) -> DataFrame:
    """Build a catch-all transfer rule for each policy that restricts unlisted routes."""
    default_effect = "lower(trim(spec.transferGovernance.defaultEffect))"
    return policies.filter(f"{default_effect} != 'allow'").selectExpr(
        "*",
        "0 AS rule_no",
        f"if({default_effect} = 'conditional', 'conditional', 'deny') AS effect",
        "array('export') AS operations",
        *(f"array('{WILDCARD}') AS {ROUTE_LISTS[field]}" for field in ROUTE),
        "true AS requires_approval",
        "true AS requires_anonymization",
    )


def _union_facts(uses: DataFrame, routes: DataFrame) -> DataFrame:
    route_key = concat_ws("|", coalesce("effect", lit("")), *ROUTE_LISTS)
    return uses.selectExpr("policy_id", TABLE, "rule_type", "use_name AS fact").union(
        routes.select("policy_id", TABLE, lit("transfer"), route_key)
    )
