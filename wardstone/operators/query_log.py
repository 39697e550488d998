"""Audit a SQL query log for table usage and column access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from wardstone.functions import request, sql_text, verdicts
from wardstone.functions.text import join_with_commas, null_if_empty, recode
from wardstone.operators.joins import deduplicate_requests, join_by_request, lookup
from wardstone.operators.rulebook import TABLE

# Column metadata needed to determine whether a statement exposes a column.
MASK_FIELDS = (TABLE, "column_name", "masking_type", "exempt_roles")

PII_COLUMN_SELECTED = "PII_COLUMN_SELECTED"

# Maps each denial reason to its finding code.
DENIAL_CODES = {
    verdicts.AI_TRAINING_BLOCKED: verdicts.AI_TRAINING_BLOCKED,
    verdicts.PROHIBITED_USE: verdicts.PROHIBITED_USE,
    verdicts.PII_FOR_MARKETING: verdicts.PROHIBITED_USE,
}

# Reason codes for which exposed columns are also reported as findings, mapped to their severity.
EXPOSURE_SEVERITIES = {
    verdicts.MASKING_REQUIRED: "warning",
    verdicts.PII_FOR_MARKETING: "error",
}


def extract_table_usage(queries: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per statement and governed table it references, numbered by first mention."""
    table_names = sql_text.extract_table_references(sql_text.normalize_sql("sql_text"))
    references = deduplicate_requests(queries, table_names.alias("names")).select(
        "request_id", posexplode("names").alias("position", TABLE)
    )
    reference_counts = references.groupBy("request_id", TABLE).agg(
        F.min("position").alias("first_position"), count("*").alias("mentions")
    )
    request_window = Window.partitionBy("request_id").orderBy("first_position")
    return lookup(reference_counts, tables.select(TABLE), [TABLE], "left_semi").select(
        "request_id",
        TABLE,
        row_number().over(request_window).alias("table_no"),
        "mentions",
    )


def build_findings(validated: DataFrame, column_access: DataFrame) -> DataFrame:
    """Build the findings that explain each statement's decision, given its ``column_access``.

    Each exposed column produces a separate warning. For a marketing purpose, all exposed columns
    are aggregated into a single error instead.
    """
    joined = join_by_request(validated, column_access.filter("is_exposed"), "left")
    findings = joined.withColumns(
        {
            "denial": recode("reason_codes", DENIAL_CODES),
            "exposure": recode("reason_codes", EXPOSURE_SEVERITIES),
        }
    ).selectExpr(
        "request_id",
        f"""stack(2, denial, 'error', NULL,
                     '{PII_COLUMN_SELECTED}', exposure, full_name) AS (code, severity, name)""",
    )
    exposure_message = concat(
        lit("Selected although masked for this role: "), "subject"
    )
    return (
        findings.dropna(subset=["code", "severity"])
        .groupBy(
            "request_id",
            "code",
            "severity",
            expr("if(severity = 'warning', name, NULL)"),
        )
        .agg(join_with_commas(sort_array(collect_list("name"))).alias("subject"))
        .withColumn("message", coalesce(verdicts.rationale("code"), exposure_message))
        .select("request_id", "code", "subject", "severity", "message")
    )


def _extract_references(queries: DataFrame, selected_only: bool) -> DataFrame:
    """Parse each statement into ``tables``, ``star``, ``selected`` and ``mentioned`` columns.

    With ``selected_only``, ``mentioned`` is limited to the selected names unless ``star`` is true.
    """
    parsed = queries.withColumn("code", sql_text.normalize_sql("sql_text")).withColumns(
        {
            "selected": sql_text.extract_selected_names("code"),
            "star": sql_text.has_star("code"),
        }
    )
    referenced_names = sql_text.extract_referenced_names("code")
    if selected_only:
        referenced_names = when(col("star"), referenced_names).otherwise(
            col("selected")
        )
    return parsed.withColumns(
        {
            "mentioned": referenced_names,
            "tables": array_distinct(sql_text.extract_table_references("code")),
        }
    )
