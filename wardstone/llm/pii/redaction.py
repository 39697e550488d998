"""Document-level PII detection and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from wardstone.llm.columns import slices_outside_spans
from wardstone.llm.frames import KEY, nest_with_key, materialize, unnest_row
from wardstone.llm.pii.candidates import generate_candidates
from wardstone.llm.pii.model import SpanModel
from wardstone.llm.pii.patterns import KINDS
from wardstone.operators.joins import lookup


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add PII ``spans`` to every row, including duplicates, in ``KINDS`` order and then by start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``
    and a ``strict`` flag. Strict matches are always kept. Other candidates are kept if the model
    accepts them and no retained span contains them; for identical offsets, the most probable one is
    kept. Null or empty text has no spans.
    """
    documents = nest_with_key(docs)
    predictions = model.judge(generate_candidates(documents))
    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    span_window = Window.partitionBy(*KEY).orderBy(
        "start", desc("end"), desc("strict"), desc("probability"), kind_rank
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("kind", "start", "end", "probability", "strict").alias("span")
    spans_by_doc = materialize(
        predictions.filter("strict OR accepted")
        .distinct()
        .withColumn("reached", prev_max_end)
        .filter("strict OR reached IS NULL OR `end` > reached")
        .groupBy(*KEY)
        .agg(sort_array(collect_list(struct(kind_rank, span)))["span"].alias("spans"))
    )
    rows = lookup(documents.select(*KEY, "row"), spans_by_doc, KEY)
    return unnest_row(rows, spans=coalesce("spans", array()))


def redact(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the ``spans`` in ``text`` with ``marker``, merging overlapping or adjacent spans."""
    parts = slices_outside_spans(make_valid_utf8("text"), col("spans"))
    return docs.withColumn(
        "text", when(col("text").isNotNull(), array_join(parts, marker))
    )
