"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table of any size.

    ``on`` lists the join keys shared by both sides, or maps each key column of ``lookup_df`` to a
    column of ``df``. The lookup table's key columns are dropped from the result.

    The catalogue and rules grow with the data, so there is no broadcast hint: Spark broadcasts the
    lookup table only if it is under the session's threshold. Otherwise both sides are shuffled and
    hot keys are split across tasks by adaptive query execution (AQE) or, if disabled, by salting.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    types = _common_types(df, lookup_df, keys)
    if not df.isStreaming and not _is_skew_join_enabled(df.sparkSession):
        left_key = _hash_sql(keys, types)
        right_key = _hash_sql({name: name for name in keys}, types)
        df, lookup_df = _salt_hot_keys(df, lookup_df, expr(left_key), expr(right_key))
        keys["_salt"] = "_salt"
    key_aliases = {name: f"_offered_{name}" for name in keys}
    # AQE only splits a skewed join that has its own shuffle directly below each side. Joining on
    # the hash guarantees this, since no upstream aggregation or downstream join shares that key.
    conditions = [f"{_hash_sql(keys, types)} = {_hash_sql(key_aliases, types)}"]
    equality_op = "<=>" if nulls_match else "="
    conditions += [f"{keys[name]} {equality_op} {key_aliases[name]}" for name in keys]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop("_salt", *key_aliases.values())


def _common_types(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str]
) -> dict[str, str]:
    """Return a common type for each key with mismatched types, so equal values hash the same."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched = {
        name: column
        for name, column in keys.items()
        if left_types.get(column) != right_types.get(name)
    }
    if not mismatched:
        return {}
    return dict(
        right.select(*mismatched).union(left.selectExpr(*mismatched.values())).dtypes
    )


def _hash_sql(columns: Mapping[str, str], types: Mapping[str, str]) -> str:
    key_exprs = (
        f"CAST({c} AS {types[key]})" if key in types else c
        for key, c in columns.items()
    )
    return f"xxhash64({', '.join(key_exprs)})"


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(name).lower() == "true" for name in settings)


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, left_key: Column, right_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``left`` and replicate the matching ``right`` rows for every salt.

    A key is hot if it exceeds one partition's share of rows, so the partition count bounds the
    number of hot keys. The salt is a hash of the first column (the row id), so it is deterministic
    across task retries.
    """
    num_partitions = min(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), 10_000
    )
    hot_keys = (
        left.select(left_key.alias("key"))
        .stat.freqItems(["key"], 1 / num_partitions)
        .first()[0]
    )
    salt = when(
        left_key.isin(hot_keys), pmod(F.hash(left.columns[0]), lit(num_partitions))
    ).otherwise(0)
    salts = sequence(
        lit(0), when(right_key.isin(hot_keys), num_partitions - 1).otherwise(0)
    )
    return left.withColumn("_salt", salt), right.withColumn("_salt", explode(salts))


def deduplicate_requests(requests: DataFrame, *fields: Column | str) -> DataFrame:
    """Select ``fields`` and deduplicate by ``request_id``, merging retried requests map-side."""
    return requests.select("request_id", *fields).dropDuplicates(["request_id"])


def join_by_request(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two DataFrames already partitioned by ``request_id``, avoiding a shuffle.

    Both grow with the log, so neither is broadcast, regardless of Spark's size estimates.
    """
    return left.join(right.hint("merge"), "request_id", how)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``place``. Each task shuffles ``k`` per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
