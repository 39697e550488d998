"""Jobs that analyze the catalogue's lineage metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstone.operators import lineage
from wardstone.sources.tables import read_table


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of source-to-dependent edges from the catalogue's lineage arrays."""
    return lineage.build_edges(read_table(spark, data_dir, "governed_tables"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transitive dependents of each table or feed, which a change or deletion affects."""
    return lineage.compute_transitive_closure(
        read_table(spark, data_dir, "governed_tables")
    )


def lineage_tag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report governed tables that are missing a control tag present on an upstream table."""
    return lineage.find_tag_gaps(read_table(spark, data_dir, "governed_tables"))
