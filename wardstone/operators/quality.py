"""Data quality checks for the catalogue, rules and loaded data. Each returns its results as rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull

from wardstone.functions import json_values as js
from wardstone.functions.text import all_matches, normalize_identifier
from wardstone.operators.joins import lookup, union_by_name
from wardstone.operators.rulebook import (
    DECIDING_RULES,
    ENFORCED,
    ROUTE,
    TABLE,
    export_routes,
    explode_uses,
    filter_by_type,
    normalize_string_array,
    with_settings,
)
from wardstone.sources.tables import create_literal_df

# A complete deployment must include at least one rule of each of these types.
REQUIRED_RULE_TYPES = (
    "permitted_use",
    "prohibited_use",
    "ai_governance",
    "column_masking",
)


def find_count_drift(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Find manually maintained table catalogue metrics that differ from the column catalogue."""
    actual_counts = columns.groupBy(TABLE).agg(
        count_if("is_pii").alias("personal"), count("*").alias("catalogued")
    )
    return (
        tables.join(actual_counts, TABLE, "left")
        .fillna(0, ["personal", "catalogued"])
        .selectExpr(
            TABLE,
            """stack(3,
                   'pii_column_count', bigint(pii_column_count), personal,
                   'classified_column_count', bigint(classified_column_count), catalogued,
                   'has_pii', bigint(has_pii), bigint(personal > 0)
               ) AS (measure, stored_value, actual_value)""",
        )
        .filter("stored_value IS DISTINCT FROM actual_value")
    )


def find_rule_problems(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Check instruction and table references, returning one row per rule and ``problem``."""
    instructions = filter_by_type(rules, "instruction").selectExpr(
        "rule_id AS instruction_id", f"{TABLE} AS instruction_table"
    )
    joined = lookup(
        rules.filter("rule_type != 'instruction'"), instructions, ["instruction_id"]
    )
    checks = {
        "no_instruction": isnull("instruction_id")
        & col("rule_type").isin(*DECIDING_RULES),
        "dangling_instruction": "instruction_id IS NOT NULL AND instruction_table IS NULL",
        "foreign_instruction": f"instruction_table != {TABLE}",
        "ungoverned_table": "governed IS NULL",
    }
    return lookup(joined, tables.selectExpr(TABLE, "true AS governed"), [TABLE]).select(
        "rule_id",
        explode(all_matches(checks)).alias("problem"),
        TABLE,
        "instruction_id",
        "instruction_table",
    )


def find_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Find each table's uses and export routes that one rule allows and another denies."""
    common_columns = (TABLE, "rule_id", f"{ENFORCED} AS enforced")
    uses = explode_uses(rules).selectExpr(
        *common_columns,
        "'use' AS subject_type",
        "use_name AS subject",
        "rule_type = 'prohibited_use' AS forbids",
    )
    routes = export_routes(rules).selectExpr(
        *common_columns,
        "'route'",
        f"concat_ws('|', {', '.join(ROUTE)})",
        "effect = 'deny'",
    )
    agg_exprs = (
        "count_if(NOT forbids) AS granting_rules",
        "count_if(forbids) AS forbidding_rules",
        "min(rule_id) FILTER (WHERE NOT forbids) AS first_granting_rule",
        "min(rule_id) FILTER (WHERE forbids) AS first_forbidding_rule",
        "any(forbids AND enforced) AS is_denied",
    )
    return (
        uses.union(routes)
        .groupBy(TABLE, "subject_type", "subject")
        .agg(*map(F.expr, agg_exprs))
        .filter("granting_rules > 0 AND forbidding_rules > 0")
    )


def find_unapplied_masks(rules: DataFrame, columns: DataFrame) -> DataFrame:
    """Find columns listed in a masking rule that have no mask in the catalogue."""
    column_names = normalize_string_array(
        js.get_string_array("settings", "columns"), normalize_identifier
    )
    required_masks = with_settings(filter_by_type(rules, "column_masking")).select(
        "rule_id", TABLE, explode(column_names).alias("column_name"), "enforcement_mode"
    )
    catalogued = columns.selectExpr(
        TABLE, "column_name", "masking_type", "'not_masked' AS problem"
    )
    return (
        lookup(required_masks, catalogued, [TABLE, "column_name"])
        .filter("column_name != '' AND masking_type IS NULL")
        .drop("masking_type")
        .fillna("not_catalogued", ["problem"])
    )


def missing_rule_types(rules: DataFrame) -> DataFrame:
    """Return the required rule types that are missing from ``rules``."""
    counts = rules.selectExpr(
        *(f"count_if(rule_type = '{t}') AS {t}" for t in REQUIRED_RULE_TYPES)
    )
    missing = all_matches(
        {rule_type: f"{rule_type} = 0" for rule_type in REQUIRED_RULE_TYPES}
    )
    return counts.select(explode(missing).alias("rule_type"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and (for strings) character counts per table and column.

    Map-side aggregation means a skewed value is shuffled only once per task. Long strings are
    replaced by their SHA-256 digest and length before the shuffle.
    """
    column_metadata = [
        {
            "table_no": table_no,
            "column_no": column_no,
            "table_name": name,
            "column_name": column,
            "is_text": data_type == "string",
        }
        for table_no, (name, df) in enumerate(tables.items())
        for column_no, (column, data_type) in enumerate(df.dtypes)
    ]
    schema = "table_no int, column_no int, table_name string, column_name string, is_text boolean"
    key_columns = ["table_no", "column_no"]
    metric_exprs = {
        "row_count": "sum(count)",
        "null_count": "sum(count) FILTER (WHERE number IS NULL)",
        "distinct_count": "count(number)",
        "char_count": "sum(if(text IS NULL, 0, count * number))",
    }
    column_stats = (
        union_by_name(
            _unpivot_cells(df, table_no) for table_no, df in enumerate(tables.values())
        )
        .groupBy(*key_columns, "text", "number")
        .count()
        .groupBy(*key_columns)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
    )
    return (
        create_literal_df(column_stats.sparkSession, column_metadata, schema)
        .join(column_stats, key_columns, "left")
        .fillna(0, list(metric_exprs))
        .withColumn("char_count", F.expr("if(is_text, char_count, NULL)"))
        .drop(*key_columns, "is_text")
    )


def _unpivot_cells(df: DataFrame, table_no: int) -> DataFrame:
    """Unpivot cells: IDs and timestamps as a compact ``number``, others as ``text`` and length."""
    # Unhashed strings are shorter than a digest, so the two can't collide.
    text_template = (
        "if(octet_length({0}) < 64, {0}, sha2({0}, 256)), bigint(length({0}))"
    )
    numeric_templates = {
        "bigint": "`{}`",
        "timestamp_ntz": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{}`)",
    }
    stack_args = (
        (
            f"{column_no}, string(NULL), {numeric_templates[data_type].format(name)}"
            if data_type in numeric_templates
            else f"{column_no}, " + text_template.format(f"string(`{name}`)")
        )
        for column_no, (name, data_type) in enumerate(df.dtypes)
    )
    return df.selectExpr(
        f"{table_no} AS table_no",
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (column_no, text, number)",
    )
