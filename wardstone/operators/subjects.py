"""Approximate distinct counts of customers and devices in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from wardstone.functions.text import ColumnOrName
from wardstone.functions.times import month_start

# A theta sketch keeps the 2**13 smallest hashes: exact up to that cardinality, ~1.1% error above.
SKETCH_SIZE_LOG2 = 13


def estimate_distinct_count(column: ColumnOrName) -> Column:
    """Estimate the distinct non-null count. Duplicates and row order don't affect the aggregate."""
    # Hash first because sketches ignore empty strings, which must count as a value here.
    hashed = when(isnotnull(column), xxhash64(column))
    return theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_SIZE_LOG2))


def count_monthly_subjects(events: DataFrame) -> DataFrame:
    """Count events, customers and devices by region and month, shuffling only fixed-size sketches."""
    return events.groupBy("region", month_start("event_ts").alias("month_start")).agg(
        count("*").alias("events"),
        estimate_distinct_count("customer_id").alias("customer_count"),
        estimate_distinct_count("device_id").alias("device_count"),
    )
