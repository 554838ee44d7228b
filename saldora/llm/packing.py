"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are split at multiples of the sequence length. Full-length pieces are used as sequences
directly and are never shuffled. Spark counts the shorter pieces by length, ``cutting_stock`` plans
packing patterns for that histogram, and each piece is assigned a slot by its rank among pieces of
the same length. Pieces are split further only if the best patterns exceed the padding limit.

Token ids are stored as little-endian uint32 bytes, the format that training loaders memory-map.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from saldora.llm.batches import map_batches, concat_ranges, to_blobs
from saldora.llm.cutting_stock import plan_patterns
from saldora.llm.frames import carried, column, literal_rows, rank_within
from saldora.llm.gap_filling import Plan, fill_gaps, count_sequences_to_keep
from saldora.llm.tokens import CachingEncoder
from saldora.operators.skew import lookup_join
from saldora.session import checkpoint_as_table

# Maximum number of distinct lengths in a plan. Longer sequences are measured in coarser units.
MAX_UNITS = 1024
TOKENISE_BATCH_BYTES = 1 << 20

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
PLACEMENT_SCHEMA = (
    "units bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_unit bigint"
)


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it into pieces that fit a sequence.

    Each piece has a ``doc_id``, its ``start`` offset in the document, its ``length``, the total
    token count ``doc_tokens`` and its token ``ids``. A null or empty text gives only the EOS token.
    Rows are processed independently, even if their id is duplicated or null. Other columns are
    ignored. Empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(tokenizer_json)
    )

    def tokenise_and_split(batch: pa.RecordBatch):
        ids, doc_offsets = encoder_broadcast.value.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], eos_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // sequence_length)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * sequence_length
        piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
        return (
            batch["id"].take(doc_indices),
            starts,
            np.diff(piece_offsets),
            doc_tokens[doc_indices],
            to_blobs(ids, piece_offsets),
        )

    texts = docs.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    return map_batches(
        texts, tokenise_and_split, PIECE_SCHEMA, "text", TOKENISE_BATCH_BYTES
    )


def place_pieces(
    pieces: DataFrame, sequence_length: int, max_padding: float = 1.0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The input needs ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``; any other
    length raises ``ValueError``. Other columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Duplicate pieces are placed separately, and ties are broken
    by a hash. Empty input gives an empty result.

    By default no piece is split. A lower ``max_padding`` splits the ``ids`` of just enough pieces
    to leave at most that fraction of padding or, failing that, less than one sequence of padding.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding is a share from 0 to 1")
    items = pieces.select(
        carried(pieces, without=["sequence_id", "offset"]),
        *("doc_id", "start", "length"),
        expr(f"int(length <=> {sequence_length}) as is_full"),
    )
    checkpointed = checkpoint_as_table(items, "is_full", compression="zstd")
    short_pieces = checkpointed.filter("is_full = 0")
    full_pieces = checkpointed.filter("is_full = 1")
    short_pieces, n_packed_sequences = _place_by_patterns(
        short_pieces, sequence_length, max_padding, full_pieces.count()
    )
    full_pieces = _assign_ids_by_file_position(full_pieces, n_packed_sequences)
    return short_pieces.union(full_pieces.withColumn("offset", lit(0))).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Build one row per sequence with padded ``input_ids``, ``n_tokens`` and piece metadata.

    ``doc_ids``, ``starts`` and ``lengths`` describe the pieces in order, as needed to build an
    attention mask.
    """
    piece_struct = "struct(offset, doc_id, start, length, ids)"
    is_full = col("length") == sequence_length
    packed_sequences = (
        placed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(
            expr(f"sort_array(collect_list({piece_struct})) as pieces"),
            expr("sum(length) as n_tokens"),
        )
    )
    full_sequences = placed.filter(is_full).selectExpr(
        "sequence_id", f"array({piece_struct})", "length"
    )
    concatenated_ids = "aggregate(pieces.ids, x'', (front, ids) -> concat(front, ids))"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return packed_sequences.union(full_sequences).selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {4 * sequence_length}, x'{pad_hex}') as input_ids",
        "n_tokens",
        "pieces.doc_id as doc_ids",
        "pieces.start as starts",
        "pieces.length as lengths",
    )


def _place_by_patterns(
    short_pieces: DataFrame,
    sequence_length: int,
    max_padding: float,
    n_full_sequences: int,
) -> tuple[DataFrame, int]:
    """Pack the short pieces and return their placements and the number of sequences used."""
    unit_size = -(-sequence_length // MAX_UNITS)
    capacity = sequence_length // unit_size
    units_expr = f"least((length + {unit_size - 1}) div {unit_size}, {capacity})"
    short_pieces = short_pieces.withColumn(
        "units", expr(f"if(length between 1 and {sequence_length}, {units_expr}, 0)")
    )
    demand = dict(short_pieces.groupBy("units").count().collect())
    if 0 in demand:
        raise ValueError(
            f"{demand[0]} pieces have no length from 1 to {sequence_length}"
        )
    plan = sorted(
        plan_patterns(demand, capacity).items(), key=lambda item: (-sum(item[0]), item)
    )
    # Safe to broadcast: the plan has a few patterns per distinct length, bounded by MAX_UNITS.
    placements = broadcast(
        literal_rows(
            short_pieces.sparkSession, _iter_placements(plan), PLACEMENT_SCHEMA
        )
    )
    placed = (
        rank_within(short_pieces, "units", ["doc_id", "start"], "rank")
        .join(placements, "units")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "row",
            "units",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_unit + (rank - first_rank) % per_sequence * units as offset",
        )
    )
    n_sequences = count_sequences_to_keep(plan, capacity, max_padding, n_full_sequences)
    if n_sequences < sum(repeats for _, repeats in plan):
        placed = fill_gaps(placed, plan, n_sequences, capacity, unit_size)
    if unit_size > 1:
        cumulative_length = F.sum("row.length").over(
            Window.partitionBy("sequence_id").orderBy("offset")
        )
        placed = placed.withColumn("offset", cumulative_length - col("row.length"))
    return placed.drop("units"), n_sequences


def _assign_ids_by_file_position(full_pieces: DataFrame, start_id: int) -> DataFrame:
    """Assign each checkpointed piece a ``sequence_id`` based on its file and row index."""
    indexed = full_pieces.selectExpr(
        "row", "xxhash64(_metadata.file_name) as file", "_metadata.row_index"
    )
    file_counts = indexed.groupBy("file").count()
    file_offsets = file_counts.selectExpr(
        "file", f"{start_id}L + sum(count) over (order by file) - count as before"
    )
    return lookup_join(indexed, file_offsets, ["file"]).selectExpr(
        "row", "before + row_index as sequence_id"
    )


def _iter_placements(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for units, count in Counter(pattern).items():
            yield units, next_rank[units], next_rank[
                units
            ] + repeats * count, count, sequence_id, offset
            next_rank[units] += repeats * count
            offset += units * count
        sequence_id += repeats
