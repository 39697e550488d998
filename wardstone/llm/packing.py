"""Packing of tokenized documents into training sequences, splitting only those that are too long."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardstone.llm.batches import slice_bytes, sizes_to_offsets, slice_batches
from wardstone.llm.bin_completion import complete_bins
from wardstone.llm.frames import materialize, sanitize_text, unnest_row
from wardstone.llm.tokenizer import Encoder, read_tokenizer

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "piece_key long, sequence_id long, offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    tokenizer_file: str | None = None,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``separator`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just the separator. Duplicate rows are kept.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(tokenizer_definition)
            token_ids, offsets = encoder.encode(batch["text"])
            full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            doc_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_indices = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(full_pieces + 1)[doc_indices]
            )
            ends = remainder[doc_indices] + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            packed_ids = slice_bytes(
                np.insert(token_ids, offsets[1:], separator), sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    group_size: int = 4096,
    steps_per_piece: int = 30,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. ``length`` must be from 1 to ``capacity``.

    A full-length piece forms its own sequence. The rest are randomly assigned to groups of about
    ``group_size``, so each group reflects the corpus length distribution regardless of ids, and
    each group is packed by bin completion. ``steps_per_piece`` limits only the search effort: every
    piece is assigned, using no more sequences than best fit would need for its group.
    """
    piece_key = monotonically_increasing_id().alias("piece_key")
    keyed_pieces = materialize(pieces.select(piece_key, struct("*").alias("row")))
    piece_lengths = keyed_pieces.selectExpr("piece_key", "bigint(row.length) AS length")
    short_pieces = piece_lengths.filter(f"NOT length <=> {capacity}")
    num_short, num_valid = short_pieces.agg(
        count("*"), count_if(short_pieces.length.between(1, capacity))
    ).first()
    if num_valid < num_short:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("piece_key", "ascending")])
        max_steps = steps_per_piece * max(len(group), group_size)
        bins = complete_bins(group["length"].to_pylist(), capacity, max_steps)
        lengths = np.concatenate(bins)
        bin_sizes = np.array([len(items) for items in bins])
        keys = np.empty(len(group), np.int64)
        keys[np.argsort(lengths, kind="stable")] = group["piece_key"].to_numpy()
        bin_starts = np.repeat(sizes_to_offsets(bin_sizes)[:-1], bin_sizes)
        offsets = sizes_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "piece_key": keys,
                "sequence_id": keys[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    num_groups = max(1, math.ceil(num_short / group_size))
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    placements = (
        short_pieces.withColumn("group", pmod(xxhash64("piece_key"), lit(num_groups)))
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
    )
    return unnest_row(
        keyed_pieces.join(placements, "piece_key", "left"),
        sequence_id=coalesce("sequence_id", "piece_key"),
        offset=coalesce("offset", lit(0)),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
