"""Table catalog search. A search has six optional filters, combined with AND."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    when,
)

from wardstone.functions.text import (
    TRIM_CHARS,
    ColumnOrName,
    all_matches,
    is_null_or_empty_array,
    normalize_identifier,
    is_true,
    null_if_empty,
    zero_if_null,
    recode,
    sorted_distinct,
)
from wardstone.operators.joins import lookup

# Unlisted sensitivity labels default to rank 0, the same as public data.
SENSITIVITY_RANKS = {
    "internal": 1,
    "medium": 1,
    "confidential": 2,
    "high": 2,
    "restricted": 3,
    "critical": 3,
}

_EXACT_FILTERS = ("database_name", "schema_name", "domain", "has_pii")


def sensitivity_rank(sensitivity: ColumnOrName) -> Column:
    """Return the rank of a sensitivity label, ignoring case."""
    return recode(lower(sensitivity), SENSITIVITY_RANKS, 0)


@dataclass(frozen=True)
class Search:
    """Filters for a catalog search. An omitted or empty filter matches every table."""

    database_name: str | None = None
    schema_name: str | None = None
    domain: str | None = None
    has_pii: bool | None = None
    compliance_any: Sequence[str] | None = None
    min_sensitivity: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for catalog rows. A null ``has_pii`` column counts as false."""
        equality_filters = {
            "database_name": (self.database_name or "").strip(TRIM_CHARS).upper(),
            "schema_name": (self.schema_name or "").strip(TRIM_CHARS).upper(),
            "domain": self.domain,
        }
        predicates = [
            col(name) == value for name, value in equality_filters.items() if value
        ]
        if self.has_pii is not None:
            predicates.append(is_true("has_pii") == self.has_pii)
        if self.compliance_any:
            tags = lit(list(self.compliance_any)).cast("array<string>")
            predicates.append(arrays_overlap("compliance_frameworks", tags))
        if self.min_sensitivity:
            min_rank = SENSITIVITY_RANKS.get(self.min_sensitivity.lower(), 0)
            predicates.append(sensitivity_rank("sensitivity") >= min_rank)
        return reduce(and_, predicates, lit(True))


def discover(tables: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Return one row per ``search_name`` and matching table, using a single scan."""
    conditions = {name: search.condition() for name, search in searches.items()}
    matched_tables = tables.filter(reduce(or_, conditions.values()))
    return matched_tables.select(
        explode(all_matches(conditions)).alias("search_name"), "*"
    )


def count_search_matches(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the tables that match the ``filters`` of each logged search.

    Both the log and the catalog are large, so this avoids a cross join. Table counts are
    pre-aggregated for every subset of filters, with null as a wildcard, and each distinct search is
    equi-joined to those counts on its filter values.
    """
    filter_cols = [*_EXACT_FILTERS, "wanted_tags", "min_rank"]
    searches = requests.select(
        "request_id",
        null_if_empty(normalize_identifier("filters.database_name")).alias(
            "database_name"
        ),
        null_if_empty(normalize_identifier("filters.schema_name")).alias("schema_name"),
        null_if_empty("filters.domain").alias("domain"),
        "filters.has_pii",
        when(
            ~is_null_or_empty_array("filters.compliance_any"),
            sorted_distinct("filters.compliance_any"),
        ).alias("wanted_tags"),
        sensitivity_rank("filters.min_sensitivity").alias("min_rank"),
    )
    probes = (
        searches.select(*filter_cols)
        .distinct()
        .withColumn("tag", expr("explode(coalesce(wanted_tags, array(NULL)))"))
    )
    # To avoid double counting, count a table only under the smallest tag it shares with a search.
    dedup_condition = (
        "tag IS NULL OR tag = array_min(array_intersect(wanted_tags, tags))"
    )
    totals = (
        lookup(
            probes,
            _table_counts(tables),
            [*_EXACT_FILTERS, "tag"],
            "inner",
            nulls_match=True,
        )
        .filter(f"rank >= min_rank AND ({dedup_condition})")
        .groupBy(*filter_cols)
        .agg(F.sum("tables").alias("total"))
    )
    match_counts = lookup(searches.distinct(), totals, filter_cols, nulls_match=True)
    return match_counts.select("request_id", zero_if_null("total").alias("total"))


def _table_counts(tables: DataFrame) -> DataFrame:
    table_attributes = tables.select(
        "database_name",
        "schema_name",
        "domain",
        is_true("has_pii").alias("has_pii"),
        sorted_distinct("compliance_frameworks").alias("tags"),
        sensitivity_rank("sensitivity").alias("rank"),
    )
    filter_combinations = table_attributes.selectExpr(
        *(
            f"explode(array_distinct(array({name}, NULL))) AS {name}"
            for name in _EXACT_FILTERS
        ),
        "explode(array_append(tags, CAST(NULL AS string))) AS tag",
        "tags",
        "rank",
    )
    return (
        filter_combinations.withColumn("tags", expr("if(tag IS NULL, NULL, tags)"))
        .groupBy(*_EXACT_FILTERS, "tag", "tags", "rank")
        .agg(count("*").alias("tables"))
    )
