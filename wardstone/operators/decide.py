"""Evaluate requests against the deployed rules.

A request is either to use a table or to run SQL. Both are evaluated in the same three steps:

1. Explode the request into one row per table and subject: its purpose, export route and columns.
2. Look up the rulebook's facts for those subjects with a single equi-join.
3. Merge each request's facts in one aggregation and derive a reason via ``facts.DECISION_STEPS``.

Rules are pre-aggregated per subject before the join and nothing is collected per table, so the cost
of a request doesn't depend on how many rules its table has, even under heavy skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    expr,
    first,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from wardstone.functions import request, sql_text, verdicts
from wardstone.functions.facts import Fact, encode_facts, matches_facts, reason
from wardstone.functions.request import Topic
from wardstone.functions.text import normalize_identifier, empty_array_if_null
from wardstone.operators.joins import (
    deduplicate_requests,
    join_by_request,
    lookup,
    union_by_name,
)
from wardstone.operators.rulebook import SUBJECT_KEY, TABLE, Rulebook

TRANSFER_REQUIREMENTS = {
    "requires_approval": Fact.NEEDS_APPROVAL,
    "requires_anonymization": Fact.NEEDS_ANONYMIZATION,
}

REQUEST_SUBJECT_KEY = ("_table", "_topic", "_subject")

# Masked column names are hashed into this many buckets to bound the size of the broadcast table.
NAME_BUCKETS = 1 << 18


class Decider(Protocol):
    """``decide`` with its rulebook bound, or its offline counterpart."""

    def __call__(
        self,
        requests: DataFrame,
        *,
        by_sql: Column,
        keep: Sequence[str],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per request with the ``keep`` and ``carry`` columns and its decision."""


def authorize(
    requests: DataFrame, rulebook: Rulebook, keep: Sequence[str]
) -> DataFrame:
    """Evaluate requests to use ``table_name``. See ``decide`` for the output schema."""
    return decide(requests, rulebook, lit(False), keep)


def validate(requests: DataFrame, rulebook: Rulebook, keep: Sequence[str]) -> DataFrame:
    """Evaluate requests to run ``sql_text`` against the usage rules of every referenced table."""
    without_transfers = replace(
        rulebook, transfer_rules=rulebook.transfer_rules.limit(0)
    )
    return decide(requests, without_transfers, lit(True), keep)


def decide(
    requests: DataFrame,
    rulebook: Rulebook,
    by_sql: Column,
    keep: Sequence[str],
    carry: Sequence[str] = (),
    grounds: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each request by its SQL where ``by_sql`` is true, and otherwise by its table.

    Returns one row per distinct value of the ``keep`` columns, which must identify a request, so
    retries are deduplicated. Adds ``decision``, ``reason_codes``, ``first_table`` (the first
    governed table) and the two ``TRANSFER_REQUIREMENTS`` flags. The ``keep`` columns are copied to
    every subject row, so prefer ``carry`` for passthrough fields, which are attached only to a
    request's first subject row.

    ``grounds`` optionally supplies rows with a subject, its ``exempt_roles`` and a ``ground``. They
    go through the same join as the facts, and an added ``grounds`` column lists each request's
    matches.
    """
    governed_table_no = when(matches_facts("facts", Fact.GOVERNED), col("_table_no"))
    requirement_cols = {
        name: matches_facts("facts", fact)
        for name, fact in TRANSFER_REQUIREMENTS.items()
    }
    first_table = min_by("_table", governed_table_no).alias("first_table")
    agg_exprs = [bit_or("facts").alias("facts"), first_table]
    if carry:
        agg_exprs.append(first("_carried", ignorenulls=True).alias("_carried"))
        requests = requests.withColumn("_carried", struct(*carry))
    if grounds is not None:
        # Transfer rules don't apply to SQL statements.
        applies = ~matches_facts("_own_facts", Fact.QUERY) | (
            col("_topic") != Topic.ROUTE.value
        )
        agg_exprs.append(collect_set(when(applies, col("ground"))).alias("grounds"))
    passthrough_cols = {name: col("_carried")[name] for name in carry}
    return (
        lookup_facts(requests, {"facts": rulebook}, by_sql, keep, grounds)
        .groupBy(*keep)
        .agg(*agg_exprs)
        .withColumns(
            {"reason_codes": reason("facts"), **requirement_cols, **passthrough_cols}
        )
        .withColumn("decision", verdicts.decision())
        .drop("facts", "_carried")
    )


def decide_small_batch(
    requests: DataFrame, rulebook: Rulebook, by_sql: Column, **columns: Sequence[str]
) -> DataFrame:
    """Run ``decide`` on a small batch, first filtering the rulebook to the referenced tables."""
    tables = (
        explode_request_subjects(requests, by_sql, [])
        .selectExpr(f"_table AS {TABLE}")
        .distinct()
    )
    return decide(requests, rulebook.among(tables), by_sql, **columns)


def evaluate_rulebooks(
    requests: DataFrame, rulebooks: Mapping[str, Rulebook], keep: Sequence[str]
) -> DataFrame:
    """Authorize requests against several rulebooks in one pass, with a reason column for each."""
    return (
        lookup_facts(requests, rulebooks, lit(False), keep)
        .groupBy(*keep)
        .agg(*(bit_or(name).alias(name) for name in rulebooks))
        .withColumns({name: reason(name) for name in rulebooks})
    )


def with_request_fields(
    decisions: DataFrame, requests: DataFrame, *fields: str
) -> DataFrame:
    """Join the given request fields onto the decisions."""
    return join_by_request(decisions, deduplicate_requests(requests, *fields))


def lookup_facts(
    requests: DataFrame,
    rulebooks: Mapping[str, Rulebook],
    by_sql: Column,
    keep: Sequence[str],
    grounds: DataFrame | None = None,
) -> DataFrame:
    """Look up the facts for each request's subjects, with one column named after each rulebook.

    Each matching row in ``grounds`` adds an output row with its ``ground``.
    """
    rule_facts = (
        union_by_name(
            rulebook.facts().withColumnRenamed("facts", name)
            for name, rulebook in rulebooks.items()
        )
        .groupBy(*SUBJECT_KEY, "exempt_roles")
        .agg(
            *(bit_or(name).alias(name) for name in rulebooks),
            lit(True).alias("_stated"),
        )
    )
    subjects = explode_request_subjects(requests, by_sql, keep)
    if grounds is not None:
        rule_facts = union_by_name(
            [rule_facts, grounds.withColumn("_stated", lit(True))]
        )
        subjects = _drop_unmasked_subjects(subjects, rulebooks)
    applies = "_stated AND array_contains(exempt_roles, _role) IS NOT TRUE"
    # Always keep the table-level row so that requests with no matching rules aren't dropped.
    return (
        lookup(subjects, rule_facts, dict(zip(SUBJECT_KEY, REQUEST_SUBJECT_KEY)))
        .filter(f"_topic = {Topic.TABLE} OR {applies}")
        .withColumns(
            {name: expr(f"_own_facts | coalesce({name}, 0)") for name in rulebooks}
        )
    )


def explode_request_subjects(
    requests: DataFrame, by_sql: Column, keep: Sequence[str]
) -> DataFrame:
    """Return one row per request, table and subject. A subject's array index sets its topic."""
    missing_cols = {
        name: expr(f"CAST(NULL AS {data_type})")
        for name, data_type in request.REQUEST_FIELDS.items()
        if name not in requests.columns
    }
    is_column = expr(f"_place >= {Topic.COLUMN}")
    first_row_value = expr("if(_place + coalesce(_table_no, 0) = 0, _carried, NULL)")
    passthrough_cols = (
        {"_carried": first_row_value} if "_carried" in requests.columns else {}
    )
    keep = [*keep, *passthrough_cols]
    return (
        requests.withColumns(missing_cols)
        .withColumns({"_by_sql": by_sql, "_code": when(by_sql, _cleaned_sql())})
        .select(*keep, *_request_subject_columns())
        .selectExpr(
            *keep,
            "_role",
            "_own_facts",
            "posexplode_outer(_tables) AS (_table_no, _table)",
            "posexplode_outer(_subjects) AS (_place, _subject)",
        )
        .filter("_subject IS NOT NULL")
        .withColumns(
            {
                **passthrough_cols,
                "_topic": expr(f"least(_place, {Topic.COLUMN})"),
                "_subject": when(is_column, normalize_identifier("_subject")).otherwise(
                    col("_subject")
                ),
            }
        )
    )


def _drop_unmasked_subjects(
    subjects: DataFrame, rulebooks: Mapping[str, Rulebook]
) -> DataFrame:
    """Filter out column names that no table masks before the shuffle, since they can't match."""

    def hash_bucket(name: str) -> Column:
        return pmod(F.hash(name), lit(NAME_BUCKETS))

    masks = union_by_name(rulebook.mask_subjects() for rulebook in rulebooks.values())
    masked_buckets = broadcast(
        masks.select(hash_bucket("column_name").alias("_slot")).distinct()
    )
    return (
        subjects.join(masked_buckets, hash_bucket("_subject") == col("_slot"), "left")
        .filter(f"_topic != {Topic.COLUMN} OR _slot IS NOT NULL")
        .drop("_slot")
    )


@cache
def _cleaned_sql() -> Column:
    return sql_text.normalize_sql("sql_text")


@cache
def _request_subject_columns() -> tuple[Column, ...]:
    def when_sql(for_sql: Column, for_table: Column) -> Column:
        return when(col("_by_sql"), for_sql).otherwise(for_table)

    tables = when_sql(
        array_distinct(sql_text.extract_table_references("_code")),
        array(request.table()),
    )
    column_names = when_sql(
        sql_text.extract_selected_names("_code"), col("column_names")
    )
    selects_all = when_sql(sql_text.has_star("_code"), request.requests_all_columns())
    # The all-columns subject already covers the facts of every individual column.
    column_subjects = concat(array(lit(None)), empty_array_if_null(column_names))
    subjects = concat(
        request.subjects(), when(selects_all, lit([""])).otherwise(column_subjects)
    )
    request_facts = {
        Fact.QUERY: "_by_sql",
        Fact.MARKETING: request.is_marketing(),
        Fact.EXPORT: request.operation_is("export"),
        Fact.ROUTE_GIVEN: isnotnull(request.export_route()),
    }
    return (
        tables.alias("_tables"),
        subjects.alias("_subjects"),
        request.requester_role().alias("_role"),
        encode_facts(request_facts).alias("_own_facts"),
    )
