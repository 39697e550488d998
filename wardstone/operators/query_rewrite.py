"""Rewrite conditionally allowed statements so that they no longer select masked columns.

Filters and joins are unchanged, so a rewrite covers the same rows. Select items and outermost
grouping keys that reference a masked column are dropped, giving a coarser grain with the same
totals. A star expands to the catalogued columns visible to the role, and a simple projection of
only masked columns becomes a row count. Statements whose semantics can't be safely preserved,
such as an aggregate over a masked column, are left for the author to revise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    every,
    exists,
    expr,
    flatten,
    forall,
    format_string,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from wardstone.functions import sql_blocks as sql
from wardstone.functions import sql_text, verdicts
from wardstone.functions.text import ColumnOrName
from wardstone.operators.decide import validate, with_request_fields
from wardstone.operators.joins import join_by_request
from wardstone.operators.query_log import MASK_FIELDS
from wardstone.operators.rulebook import TABLE, Rulebook
from wardstone.sources.store import stage

_CONTEXT_COLUMNS = ("operation", "intended_use", "actor_role")
_STATEMENT_COLUMNS = (
    "request_id",
    *_CONTEXT_COLUMNS,
    "original_sql",
    "withheld_columns",
)

# Known scalar functions and keywords that can precede "(". Any other call may be an aggregate.
_SCALAR_FUNCTIONS = (
    "CAST|COALESCE|CONCAT|CONCAT_WS|IFNULL|INITCAP|LEFT|LENGTH|LOWER|LTRIM|MD5|NULLIF|NVL|REPLACE"
    "|RIGHT|RTRIM|SHA2|SPLIT_PART|SUBSTR|SUBSTRING|TRIM|UPPER|AND|ELSE|IN|NOT|OR|THEN|WHEN"
)
_MAY_AGGREGATE = (
    rf'(?i)\b(?!(?:{_SCALAR_FUNCTIONS})\b)\w+["`]?{sql.OPTIONAL_WHITESPACE}\('
)
_AGGREGATES = (
    rf"(?i)\b(?:AVG|COUNT|MAX|MIN|SUM){sql.OPTIONAL_WHITESPACE}\((?!.*\bOVER\b)"
)
_GROUP_KEYS = rf"(?s){sql.clause_pattern('GROUP')}\s+(?i:BY)(.*?){sql.CLAUSE_END}"

# Branch flag name -> (column to search, regex to match).
_CLAUSE_FLAGS = {
    "is_distinct": ("head", sql.clause_pattern("DISTINCT")),
    "is_grouped": ("tail", sql.clause_pattern("GROUP")),
    "is_sorted": ("tail", sql.clause_pattern("ORDER")),
    "picks_rows": ("tail", sql.clause_pattern("HAVING|QUALIFY|LIMIT|OFFSET|FETCH")),
    "has_subtotals": ("tail", sql.clause_pattern("ROLLUP|CUBE|GROUPING")),
    "picks_in_list": ("branch", sql.clause_pattern(r"TOP|INTO|DISTINCT\s+ON")),
    "numbers_keys": ("tail", rf"(?s){sql.clause_pattern('BY')}(?:.*,)?\s*\d+(?![\w.])"),
    "compares_rows": ("block", sql.clause_pattern(r"INTERSECT|EXCEPT|UNION(?!\s+ALL)")),
}

# True when dropping a column would change the rows or measures, or leave an unresolved reference.
_CHANGES_SEMANTICS = """
    is_changed AND (compares_rows OR alias_in_use OR loses_measure OR has_subtotals OR picks_in_list
        OR is_distinct AND NOT is_outermost
        OR numbers_keys AND NOT may_coarsen
        OR may_coarsen AND (loses_computed_key OR loses_grouping AND NOT keeps_aggregate))
    OR filters_subquery_by_masked"""

_BRANCH_TEXT = """
    CASE WHEN NOT is_changed THEN branch
         WHEN size(new_items) > 0 THEN concat_ws(' ', head, array_join(new_items, ', '), new_tail)
         WHEN may_coarsen AND NOT (is_sorted OR is_distinct OR is_grouped)
             THEN concat_ws(' ', head, 'COUNT(*) AS row_count', new_tail)
         WHEN NOT is_outermost THEN concat_ws(' ', head, 'NULL AS withheld_1', tail) END"""


def _rewrite_branches(statements: DataFrame) -> DataFrame:
    """Return one row per block and branch with its new ``text``, null if it can't be rewritten."""
    has_subquery_source = exists(
        "sources", lambda source: ~source["name"].contains(".")
    )
    new_tail = _remove_masked_keys(_remove_masked_keys(col("tail"), "GROUP"), "ORDER")
    group_keys = split(regexp_extract("tail", _GROUP_KEYS, 1), ",")
    return (
        statements.withColumn("blocks", sql.split_blocks("original_sql"))
        .selectExpr("*", "posexplode_outer(blocks) AS (block_no, block)")
        .select(
            "*", posexplode(sql.split_branches("block")).alias("branch_no", "branch")
        )
        .withColumns(sql.parse_select("branch"))
        .withColumns(
            {
                name: col(column).rlike(pattern)
                for name, (column, pattern) in _CLAUSE_FLAGS.items()
            }
        )
        .selectExpr(
            "*",
            "block_no = size(blocks) - 1 AS is_outermost",
            "is_outermost AND NOT picks_rows AS may_coarsen",
            "branch != block OR numbers_keys AS positional",
        )
        .withColumns(
            {
                "lost": F.filter("items", lambda item: _references_masked_column(item)),
                "new_items": _rewrite_select_items(),
            }
        )
        .withColumns(
            {
                "is_changed": expr("new_items != items"),
                "new_tail": when(col("may_coarsen"), new_tail).otherwise(col("tail")),
                "loses_measure": exists(
                    "lost", lambda item: item.rlike(_MAY_AGGREGATE)
                ),
                "keeps_aggregate": exists(
                    "new_items", lambda item: item.rlike(_AGGREGATES)
                ),
                "loses_computed_key": exists(group_keys, _is_computed_from_masked),
                "loses_grouping": forall(
                    group_keys, lambda key: _references_masked_column(key)
                ),
                "alias_in_use": exists("lost", _alias_in_use),
                "filters_subquery_by_masked": has_subquery_source
                & _references_masked_column("tail"),
            }
        )
        .withColumn("text", expr(f"if({_CHANGES_SEMANTICS}, NULL, {_BRANCH_TEXT})"))
    )


def _reassemble_statements(branches: DataFrame) -> DataFrame:
    """Rebuild ``sql_text``; null if a branch wasn't rewritable or a subquery expression changed."""
    subqueries = sql.extract_subquery_placeholders(concat_ws(" ", "items", "tail"))
    subquery_exprs = array_except(subqueries, "sources.name")
    blocks = branches.groupBy("request_id", "block_no").agg(
        expr(
            "array_join(sort_array(collect_list((branch_no, text))).text, ' ') AS text"
        ),
        expr("every(text IS NOT NULL) AS is_whole"),
        expr("any(is_changed) AS is_changed"),
        expr("any(is_changed AND is_outermost AND size(new_items) = 0) AS is_count"),
        flatten(collect_list(subquery_exprs)).alias("as_values"),
    )
    changed_blocks = collect_list(
        when(col("is_changed"), sql.subquery_placeholder("block_no"))
    )
    subquery_exprs_unchanged = ~arrays_overlap(
        changed_blocks, flatten(collect_list("as_values"))
    )
    return (
        blocks.groupBy("request_id")
        .agg(
            expr("sort_array(collect_list((block_no, text))).text AS texts"),
            (every("is_whole") & subquery_exprs_unchanged).alias("is_whole"),
            expr("any(is_count) AS is_count"),
        )
        .withColumn("sql_text", when(col("is_whole"), sql.assemble_statement("texts")))
        .select("request_id", "sql_text", "is_count")
    )


def _references_masked_column(text: ColumnOrName) -> Column:
    return arrays_overlap(
        sql_text.extract_referenced_names(sql.normalize_identifiers(text)), "masked"
    )


def _is_computed_from_masked(key: Column) -> Column:
    return _references_masked_column(key) & ~sql.normalize_identifiers(key).rlike(
        r"\A\s*[\w.]+\s*\z"
    )


def _alias_in_use(item: Column) -> Column:
    alias = sql.item_alias(sql.normalize_identifiers(item))
    alias_pattern = concat(lit(r"\b"), alias, lit(r"\b"))
    match_count = regexp_count(sql_text.normalize_sql("original_sql"), alias_pattern)
    return isnotnull(alias) & ~array_contains("masked", alias) & (match_count > 1)


def _rewrite_select_items() -> Column:
    """Expand stars and drop masked select items, or replace them with NULL if position matters."""

    def expand_star(star: Column) -> Column:
        def get_visible_columns(source: Column) -> Column:
            qualifier = when(
                size("sources") > 1, coalesce(source["alias"], source["name"])
            )
            source_columns = F.filter(
                "selected", lambda column: column[TABLE] == source["name"]
            )
            visible_names = F.filter(
                source_columns, lambda column: ~column["is_exposed"]
            )["column_name"]
            qualified_names = transform(
                visible_names, lambda name: concat_ws(".", qualifier, name)
            )
            return when(size(source_columns) > 0, qualified_names)

        matching_sources = F.filter(
            "sources", lambda source: sql.may_refer_to(star, source)
        )
        return when(
            ~col("positional"),
            flatten(transform(matching_sources, get_visible_columns)),
        )

    def rewrite_item(item: Column, position: Column) -> Column:
        normalized = sql.normalize_identifiers(item)
        null_placeholder = format_string("NULL AS withheld_%d", position + 1)
        return (
            when(
                sql.is_star(normalized), coalesce(expand_star(normalized), array(item))
            )
            .when(~_references_masked_column(item), array(item))
            .when(col("positional"), array(null_placeholder))
            .otherwise(array())
        )

    return flatten(transform("items", rewrite_item))


def _remove_masked_keys(tail: Column, keyword: str) -> Column:
    """Remove masked keys from the GROUP BY or ORDER BY clause in a branch's ``tail``."""
    prefix_pattern = rf"{sql.clause_pattern(keyword)}\s+(?i:BY)"

    def rewrite_clause(clause: Column) -> Column:
        keys = split(regexp_replace(clause, prefix_pattern, ""), ",")
        unmasked_keys = array_join(
            F.filter(keys, lambda key: ~_references_masked_column(key)), ","
        )
        new_clause = regexp_replace(unmasked_keys, r"(?s).+", f"{keyword} BY $0 ")
        return when(clause.rlike(rf"\A{prefix_pattern}"), new_clause).otherwise(clause)

    return array_join(transform(split(tail, sql.CLAUSE_END), rewrite_clause), "")
