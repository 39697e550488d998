"""Classify columns as PII by name, using a model trained on labeled columns.

A name's suffix identifies what the column holds (``BILLING_PHONE`` vs. ``PHONE_CHECKED``), so this
is a suffix backoff model. It starts from the global PII rate and updates it with the rate among
names sharing the same words, then the same last one, two and three words. Each update is weighted
by its sample count. Training only aggregates integer counts, so the result doesn't depend on how
the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, regexp_extract_all, upper

from wardstone.operators.joins import lookup

MAX_SUFFIX_LENGTH = 3

# Smoothing weight of the previous level's estimate, as a pseudo-count of training columns.
PRIOR_WEIGHT = 2

_GLOBAL_LEVEL = -1
_WORD_LEVEL = 0


def train(labeled: DataFrame) -> DataFrame:
    """Return total (``seen``) and PII (``personal``) column counts per level and feature."""
    counts_by_name = labeled.groupBy("column_name").agg(
        count("*").alias("seen"), count_if("is_pii").alias("personal")
    )
    return (
        _with_features(counts_by_name)
        .groupBy("level", "feature")
        .agg(F.sum("seen").alias("seen"), F.sum("personal").alias("personal"))
    )


def predict(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``pii_probability`` and ``predicted_pii``. Each distinct name is scored once."""

    def sum_sql(column: str, level: int) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE level = {level}), 0)"

    estimate = f"{sum_sql('personal', _GLOBAL_LEVEL)} / greatest({sum_sql('seen', _GLOBAL_LEVEL)}, 1)"
    for level in range(_WORD_LEVEL, MAX_SUFFIX_LENGTH + 1):
        estimate = (
            f"({sum_sql('personal', level)} + {PRIOR_WEIGHT} * {estimate})"
            f" / ({sum_sql('seen', level)} + {PRIOR_WEIGHT})"
        )
    features = _with_features(columns.select("column_name").distinct())
    scores = (
        lookup(features, model, ["level", "feature"])
        .groupBy("column_name")
        .agg(expr(estimate).alias("pii_probability"))
    )
    scored = lookup(columns, scores, ["column_name"])
    return scored.selectExpr("*", "pii_probability >= 0.5 AS predicted_pii")


def _with_features(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(upper("column_name"), lit(r"\p{L}+"), 0)
    return df.withColumn("words", words).selectExpr(
        *df.columns,
        f"""inline(concat(
                array(({_GLOBAL_LEVEL} AS level, '' AS feature)),
                transform(array_distinct(words), word -> ({_WORD_LEVEL} AS level, word AS feature)),
                transform(slice(words, 1, {MAX_SUFFIX_LENGTH}), (word, n) ->
                    (n + 1 AS level, array_join(slice(words, -n - 1, n + 1), ' ') AS feature))))""",
    )
