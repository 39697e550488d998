"""Column-level lineage for logged SQL statements.

Each select item maps an output column to its candidate sources. References to base tables are
joined to the catalogue, and the resulting metadata is propagated outwards through subqueries
and common table expressions, with one join per nesting level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    explode_outer,
    expr,
    first,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    transform,
    trim,
    when,
)

from wardstone.functions import sql_blocks as sql
from wardstone.functions.sql_blocks import SUBQUERY
from wardstone.functions.text import first_match
from wardstone.operators.joins import deduplicate_requests, lookup, union_by_name
from wardstone.operators.rulebook import TABLE
from wardstone.sources.store import stage

UNSUPPORTED = "unsupported_syntax"

# Lineage statuses for an output column, ordered from most to least resolved.
STATUSES = (
    "resolved",
    "ambiguous_table",
    "uncatalogued_column",
    "ungoverned_table",
    "no_column",
    UNSUPPORTED,
)

_OUTPUT_KEY = ("request_id", "block", "is_outermost", "item_no")
_ORIGIN_COLUMNS = (TABLE, "column_name", "is_pii", "masking_type", "status")

_CONSTANTS = "NULL|TRUE|FALSE|CURRENT_DATE|CURRENT_TIMESTAMP"
# Matches identifiers (excluding constants and function names) and subquery placeholders.
_REFERENCE_PATTERN = (
    rf"(?<![\w.])(?!(?:{_CONSTANTS})\b)[A-Z_][\w.]*+(?!\s*\()|{SUBQUERY}\d+{SUBQUERY}"
)


def _extract_column_references(queries: DataFrame) -> DataFrame:
    """Return one row per select item, referenced name (``reads``) and candidate ``source``."""
    # A set operation takes its output column names from the first branch.
    branch_window = Window.partitionBy("request_id", "block", "item_no").orderBy(
        "branch_no"
    )
    is_identifier = col("expression").rlike(r"\A[A-Z_][\w.]*\z")
    item_name = coalesce(
        sql.item_alias("item"),
        when(sql.is_star("item"), "*").when(
            is_identifier, substring_index("expression", ".", -1)
        ),
    )
    references = when(sql.is_star("item"), array("item")).otherwise(
        array_distinct(regexp_extract_all("expression", lit(_REFERENCE_PATTERN), 0))
    )
    # Set operations match columns by position, which the catalogue doesn't record.
    is_star_in_set_op = sql.is_star("item") & col("text").rlike(sql.SET_OPERATOR)
    items = (
        _parse_branches(queries)
        # A non-outer explode would make Spark re-evaluate the array just to check if it is empty.
        .selectExpr("*", "posexplode_outer(items) AS (position, item)")
        .withColumns(
            {"item_no": expr("position + 1"), "expression": sql.item_expression("item")}
        )
        .select(
            *_OUTPUT_KEY,
            "sources",
            first(item_name).over(branch_window).alias("output_name"),
            (is_identifier | sql.is_star("item")).alias("is_direct"),
            references.alias("reads"),
            (col("understood") & isnotnull("item") & ~is_star_in_set_op).alias(
                "understood"
            ),
        )
        .withColumn("reads", explode_outer("reads"))
    )
    is_subquery = col("reads").startswith(SUBQUERY)
    candidate_targets = F.filter(
        "sources", lambda source: sql.may_refer_to("reads", source)
    )["target"]
    sources = when(is_subquery, array("reads")).otherwise(candidate_targets)
    unqualified_name = when(is_subquery, "*").otherwise(
        trim(substring_index("reads", ".", -1))
    )
    return items.withColumn("source", explode_outer(sources)).select(
        *_OUTPUT_KEY,
        "output_name",
        "is_direct",
        "source",
        expr("understood AND (reads IS NULL OR source IS NOT NULL) AS understood"),
        unqualified_name.alias("reads"),
    )


def _parse_branches(queries: DataFrame) -> DataFrame:
    """Return one row per block and branch. Each source's ``target`` is a table or a placeholder."""

    def resolve_target(source: Column) -> Column:
        name = source["name"]
        cte_block_nos = F.filter("definitions", lambda cte: cte["name"] == name)[
            "block_no"
        ]
        # Only earlier blocks can be referenced, so lineage traversal always terminates.
        nearest_block_no = array_max(
            F.filter(cte_block_nos, lambda n: n < col("block_no"))
        )
        return source.withField(
            "target",
            nvl2(nearest_block_no, sql.subquery_placeholder(nearest_block_no), name),
        )

    query_blocks = deduplicate_requests(
        queries.filter("sql_text IS NOT NULL"),
        sql.split_blocks(sql.normalize_identifiers("sql_text")).alias("blocks"),
        sql.has_simple_identifiers("sql_text").alias("understood"),
    )
    bare_subquery_pattern = (
        rf"\A({sql.SET_OPERATOR}(?:\s+ALL)?)?\s*({SUBQUERY}\d+{SUBQUERY})"
    )
    return (
        query_blocks.select(
            "request_id",
            "understood",
            size("blocks").alias("block_count"),
            sql.extract_ctes("blocks").alias("definitions"),
            posexplode_outer("blocks").alias("block_no", "text"),
        )
        .select(
            "*", posexplode(sql.split_branches("text")).alias("branch_no", "branch")
        )
        .withColumn(
            "branch",
            regexp_replace("branch", bare_subquery_pattern, "$1 SELECT * FROM $2"),
        )
        .withColumns(sql.parse_select("branch"))
        .withColumns(
            {
                "understood": col("understood") & sql.is_supported("branch"),
                "block": sql.subquery_placeholder("block_no"),
                "is_outermost": expr("block_no = block_count - 1"),
                "sources": transform("sources", resolve_target),
            }
        )
    )


def _propagate_origins(inner_origins: DataFrame, references: DataFrame) -> DataFrame:
    upstream_outputs = inner_origins.selectExpr(
        "request_id",
        "block AS source",
        "output_name AS offered",
        "is_direct AS was_direct",
        *_ORIGIN_COLUMNS,
    )
    return (
        references.join(upstream_outputs, ["request_id", "source"])
        .filter("reads = '*' OR offered IN ('*', reads)")
        .selectExpr(
            *_OUTPUT_KEY,
            "if(output_name = '*', offered, output_name) AS output_name",
            "is_direct AND was_direct AS is_direct",
            *_ORIGIN_COLUMNS,
        )
        .distinct()
    )
