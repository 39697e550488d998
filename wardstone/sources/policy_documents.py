"""Policy documents: versioned YAML files that define usage rules for the tables they select."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, expr, lit, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardstone.functions.text import first_match, normalize_identifier, sorted_distinct
from wardstone.sources.tables import read_text_files, repartition_small_input

try:
    import yaml
except ImportError:
    yaml = None

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Substrings that every policy document must contain.
REQUIRED_MARKERS = (
    "apiVersion: policy.example/v1",
    "kind: DataPolicy",
    "spec:",
    "selector:",
)

DOCUMENT_SCHEMA = """
    metadata struct<
        name: string, version: string, description: string,
        labels: map<string, string>, tags: array<string>>,
    spec struct<
        enforcementMode: string,
        priority: bigint,
        selector: struct<tables: array<string>>,
        classification: struct<sensitivity: string, category: string>,
        accessControl: struct<masking: struct<
            type: string,
            config: struct<
                showFirst: bigint, showLast: bigint, maskChar: string, preserveFormat: boolean>,
            exemptRoles: array<string>>>,
        transferGovernance: struct<
            defaultEffect: string,
            rules: array<struct<
                id: string, effect: string, operations: array<string>,
                destinationSystems: array<string>, destinationJurisdictions: array<string>,
                consumerJurisdictions: array<string>,
                requiresApproval: boolean, requiresAnonymization: boolean>>>,
        meaningLayer: struct<
            permittedUses: array<string>,
            prohibitedUses: array<string>,
            businessContext: struct<
                owner: string, steward: string, domain: string, purpose: string,
                definitions: map<string, string>>,
            aiGovernance: struct<allowTraining: boolean, allowInference: boolean>,
            retention: struct<period: string, trigger: string, action: string>,
            lineage: struct<sources: array<string>, transformations: array<string>>>>"""

STATUS_RULES = (
    ("NOT marked", "missing_marker"),
    ("document IS NULL", "unreadable"),
    ("coalesce(document.metadata.name, '') = ''", "incomplete"),
    ("document.spec.selector.tables IS NULL", "incomplete"),
)

VALID_POLICY_FILTER = "status = 'valid'"


def read_policy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read YAML files into a DataFrame with the ``policy_files`` schema."""
    return read_text_files(spark, path).withColumnRenamed("modified_at", "committed_at")


def parse_policies(files_df: DataFrame) -> DataFrame:
    """Parse each file against ``DOCUMENT_SCHEMA``, returning its ``status`` and, if valid, fields.

    Adds ``policy_id``, ``version``, the selected ``tables``, ``metadata`` and ``spec``. Spark has
    no YAML reader, so parsing runs in Python, on Arrow batches on the executors.
    """
    if yaml is None:
        raise ImportError("Reading policy documents needs PyYAML.")
    document_type = StructType.fromDDL(DOCUMENT_SCHEMA)
    arrow_type = to_arrow_type(document_type)
    has_markers = expr(
        " AND ".join(f"contains(content, '{marker}')" for marker in REQUIRED_MARKERS)
    )
    raw_df = repartition_small_input(files_df, "file_id").withColumn(
        "marked", coalesce(has_markers, lit(False))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = [
                _conform_to_type(_load_yaml(text), arrow_type)
                for text in batch["content"].to_pylist()
            ]
            yield batch.drop_columns("content").append_column(
                "document", pa.array(documents, arrow_type)
            )

    passthrough_schema = StructType(list(raw_df.drop("content").schema))
    tables = transform("document.spec.selector.tables", normalize_identifier)
    return (
        raw_df.mapInArrow(
            parse_batches, passthrough_schema.add("document", document_type)
        )
        .withColumn("status", first_match(STATUS_RULES, "valid"))
        .withColumn("document", expr(f"if({VALID_POLICY_FILTER}, document, NULL)"))
        .select(
            *files_df.drop("content").columns,
            "status",
            expr("document.metadata.name AS policy_id"),
            "document.metadata.version",
            array_remove(sorted_distinct(tables), "").alias("tables"),
            "document.*",
        )
    )


def _load_yaml(text: str | None) -> object:
    """Parse a single YAML document with the safe loader. Return None if it is empty or invalid."""
    try:
        return yaml.load(text or "", getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except (yaml.YAMLError, ValueError, LookupError, AttributeError, RecursionError):
        # Invalid scalars, such as February 30, raise built-in exceptions rather than YAMLError.
        return None


def _conform_to_type(value: object, target_type: pa.DataType) -> object:
    """Conform a value to an Arrow type, dropping unknown fields and nulling type mismatches."""
    if pa.types.is_struct(target_type) and isinstance(value, dict):
        return {
            field.name: _conform_to_type(value.get(field.name), field.type)
            for field in target_type
        }
    if pa.types.is_map(target_type) and isinstance(value, dict):
        return [
            (k, _conform_to_type(v, target_type.item_type))
            for k, v in value.items()
            if isinstance(k, str)
        ]
    if pa.types.is_list(target_type) and isinstance(value, list):
        return [_conform_to_type(entry, target_type.value_type) for entry in value]
    matches_type = (
        (type(value) is str and pa.types.is_string(target_type))
        or (type(value) is bool and pa.types.is_boolean(target_type))
        or (
            type(value) is int
            and pa.types.is_int64(target_type)
            and value.bit_length() < 64
        )
    )
    return value if matches_type else None
