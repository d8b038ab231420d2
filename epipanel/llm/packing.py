"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each chunk longer than half the capacity starts a new sequence, leaving a gap of free space.
Each iteration then works as follows:

1. Pending chunks and gaps are range-sorted together by descending size.
2. A sequential scan would push gaps onto a stack and pop one for each chunk: its successor, the
   smallest free gap that fits. The stack height is a prefix sum, so each row can compute its stack
   level from its rank. Chunks competing for the same gap get different levels.
3. Gaps and chunks alternate within a level, and each chunk is assigned to the preceding gap.
4. The longest unmatched chunks start new sequences, gaps are updated, and the rest stay pending.

Each iteration assigns a whole band of lengths, so the iteration count is logarithmic in the capacity
and independent of corpus size. The iterations only process IDs and lengths.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import literal_array
from epipanel.llm.batches import aggregate_text_batches
from epipanel.llm.tables import passthrough_struct
from epipanel.llm.tokenizing import Encoder
from epipanel.session import get_shuffle_partitions
from epipanel.sources.scratch import Materializer, stage, workspace

MAX_SEQUENCE_LENGTH = 1024

# Rows of equal size are split across multiple ranges only when their count exceeds this threshold.
MIN_RANGE_ROWS = 100

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 token IDs).
    A null or empty text yields one chunk containing only ``end_id``. Rows are not deduplicated,
    regardless of their ID, and other columns are ignored.
    """
    encoder = Encoder(tokenizer_file)
    end_bytes = end_id.to_bytes(4, "little")

    def chunk_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        chunks = []
        for doc_id, token_ids in zip(
            doc_ids.to_pylist(), encoder.encode(texts), strict=True
        ):
            token_bytes = token_ids.tobytes() + end_bytes
            boundaries = [0, *reversed(range(len(token_ids) + 1, 0, -capacity))]
            for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
                chunks.append(
                    (
                        doc_id,
                        chunk_index,
                        start,
                        stop - start,
                        token_bytes[4 * start : 4 * stop],
                    )
                )
        return list(zip(*chunks, strict=True))

    return aggregate_text_batches(
        documents.select("text", "doc_id"), chunk_batch, _CHUNK_SCHEMA
    )


def pack_sequences(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset`` in that sequence, replacing existing columns with those names.

    The total ``length`` of a sequence is at most ``capacity``, and its rows are contiguous from
    offset 0. Every row, including duplicates, is assigned exactly once; the assignment of equal-length
    rows depends on input order. A length that is null or outside 1 to ``capacity`` raises an error.
    Empty input returns an empty DataFrame.
    """
    length = F.col("length")
    length_error = F.raise_error(f"Every piece needs a length from 1 to {capacity}")
    size = F.when(length.between(1, capacity), length.cast("int")).otherwise(
        length_error
    )
    columns = F.monotonically_increasing_id().alias("piece"), size.alias("size")
    indexed = stage(
        chunks.select(passthrough_struct(chunks, "sequence_id", "offset"), *columns),
        "pieces",
    )
    partial_chunks = indexed.filter(F.col("size") < capacity)
    full_chunks = indexed.filter(F.col("size") == capacity)

    with workspace(chunks.sparkSession, "packing") as materialize:
        assigned = _place(partial_chunks.drop("row"), capacity, materialize)
        sequence_window = Window.partitionBy("sequence").orderBy(
            F.desc("size"), "piece"
        )
        offset = F.sum("size").over(sequence_window) - F.col("size")
        positions = stage(
            assigned.select(
                "piece", F.col("sequence").alias("sequence_id"), offset.alias("offset")
            ),
            "places",
        )
    single_chunk_sequences = full_chunks.select(
        "row.*", _long_chunk_sequence_id(), F.lit(0)
    )
    return (
        partial_chunks.join(positions, "piece")
        .select("row.*", "sequence_id", "offset")
        .union(single_chunk_sequences)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)


def _long_chunk_sequence_id() -> Column:
    """Return the even ID of a sequence started by a long chunk. Sequences created during iteration get odd IDs."""
    return 2 * F.col("piece")


def _is_gap() -> Column:
    return F.col("piece").isNull()


def _place(chunks: DataFrame, capacity: int, materialize: Materializer) -> DataFrame:
    """Assign each chunk a ``sequence``. Between iterations, pending chunks have a null ``sequence`` and gaps a null ``piece``."""
    size = F.col("size")
    is_long = 2 * size > capacity
    assigned_dfs = [
        chunks.filter(is_long).select(
            "piece", _long_chunk_sequence_id().alias("sequence"), "size"
        )
    ]
    pending = chunks.select(
        F.when(~is_long, F.col("piece")).alias("piece"),
        F.when(is_long, _long_chunk_sequence_id()).alias("sequence"),
        F.when(is_long, capacity - size).otherwise(size).alias("size"),
    )
    is_assigned = ~_is_gap() & F.col("sequence").isNotNull()
    sequence_count = 0
    while layout := _Line.of(pending, capacity):
        new_sequence, sequence_count = layout.openings(capacity, sequence_count)
        updated = materialize(_update_gaps(layout.matched(new_sequence), capacity))
        assigned_dfs.append(updated.filter(is_assigned))
        pending = updated.filter(~is_assigned)
    return reduce(DataFrame.union, assigned_dfs)


@dataclass(frozen=True)
class _Line:
    """Pending chunks and gap candidates, partitioned into ranges by descending size, with gaps first on ties.

    ``sizes`` holds the chunk or gap size of each range, and ``heights`` the stack height before each
    range and after the last. There are at most two ranges per size, plus one per shuffle partition.
    """

    rows: DataFrame
    sizes: np.ndarray
    heights: np.ndarray
    longest: int

    @classmethod
    def of(cls, pending: DataFrame, capacity: int) -> "_Line | None":
        """Partition the chunks and gaps into ranges, or return ``None`` if no chunks are pending."""
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in pending.groupBy(_is_gap(), "size").count().collect():
            counts[int(is_gap), size] = count
        chunk_counts, gap_counts = counts
        if not chunk_counts.any():
            return None
        df, candidate_counts = _build_gap_candidates(pending, chunk_counts, gap_counts)

        run_lengths = np.column_stack([chunk_counts, candidate_counts]).ravel()[::-1]
        ranges_per_run = -(
            -run_lengths
            // max(
                math.ceil(run_lengths.sum() / get_shuffle_partitions(df.sparkSession)),
                MIN_RANGE_ROWS,
            )
        )
        run_index = 2 * (capacity - F.col("offered")) + (~_is_gap()).cast("int")
        salt = F.pmod(
            F.hash("piece", "sequence"),
            F.get(literal_array(ranges_per_run, "int"), run_index),
        )
        df = df.withColumn(
            "range",
            F.get(
                literal_array(np.cumsum(ranges_per_run) - ranges_per_run, "int"),
                run_index,
            )
            + salt,
        )
        row_counts = np.repeat(run_lengths, ranges_per_run)
        if ranges_per_run.max() > 1:
            counts_by_range = dict(df.groupBy("range").count().collect())
            row_counts = np.array(
                [
                    counts_by_range.get(range_id, 0)
                    for range_id in range(len(row_counts))
                ]
            )
        range_to_run = np.repeat(np.arange(len(run_lengths)), ranges_per_run)
        heights = np.cumsum([0, *np.where(range_to_run % 2, -row_counts, row_counts)])
        return cls(
            df,
            capacity - range_to_run // 2,
            heights,
            int(np.flatnonzero(chunk_counts)[-1]),
        )

    def matched(self, new_sequence: Column) -> DataFrame:
        """Assign each chunk the sequence of its successor gap, falling back to ``new_sequence``.

        A level has at most one gap and one chunk of each size, so its window partition stays small.
        """
        rank = F.row_number().over(
            Window.partitionBy("range").orderBy("piece", "sequence")
        )
        height = F.get(literal_array(self.heights, "long"), "range")
        with_levels = self.rows.withColumn(
            "level", height + F.when(_is_gap(), rank).otherwise(1 - rank)
        )
        successor = F.lag("sequence").over(Window.partitionBy("level").orderBy("range"))
        return with_levels.withColumn(
            "sequence", F.coalesce("sequence", successor, new_sequence)
        )

    def openings(self, capacity: int, sequence_count: int) -> tuple[Column, int]:
        """Return new sequence IDs for unmatched chunks in the longest band (else null) and the updated sequence count.

        A chunk is unmatched if it takes the stack height to a new minimum, so its negated level is its
        rank among unmatched chunks. Chunks that fit ``k`` to a sequence fill new sequences in groups of ``k``.
        """
        unmatched_before = -np.minimum.accumulate(self.heights)
        min_per_sequence = capacity // self.longest
        band = range(min_per_sequence, min_per_sequence + max(min_per_sequence // 2, 1))
        slot_offsets = dict.fromkeys(band, 0)
        for slot_count, range_ids in groupby(
            range(len(self.sizes)),
            lambda range_id: capacity // int(self.sizes[range_id]),
        ):
            if slot_count in band:
                range_ids = list(range_ids)
                start = int(unmatched_before[range_ids[0]])
                end = int(unmatched_before[range_ids[-1] + 1])
                slot_offsets[slot_count] = sequence_count * slot_count - start
                sequence_count += -((start - end) // slot_count)
        per_sequence = F.call_function("div", F.lit(capacity), F.col("size"))
        slot = F.get(
            literal_array(slot_offsets.values(), "long"),
            (per_sequence - min_per_sequence).cast("int"),
        ) - F.col("level")
        return 2 * F.call_function("div", slot, per_sequence) + 1, sequence_count


def _build_gap_candidates(
    pending: DataFrame, chunk_counts: np.ndarray, gap_counts: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the chunks and gap candidates with their ``offered`` size, and the candidate count per size.

    Each gap yields a candidate for its free space, then for the space guaranteed to remain after one
    chunk, two chunks, and so on, stopping once there are enough candidates for all pending chunks.
    Gaps too small for any chunk are dropped.
    """
    shortest, longest = (int(size) for size in np.flatnonzero(chunk_counts)[[0, -1]])
    candidate_counts = np.zeros_like(gap_counts)
    max_per_gap = 0
    while (
        max_per_gap * longest < len(gap_counts)
        and candidate_counts[longest:].sum() < chunk_counts.sum()
    ):
        candidate_counts[: len(gap_counts) - max_per_gap * longest] += gap_counts[
            max_per_gap * longest :
        ]
        max_per_gap += 1
    candidate_counts[:shortest] = 0
    candidate_sizes = F.slice(
        F.sequence("size", F.lit(shortest), F.lit(-longest)), 1, max_per_gap
    )
    sizes = F.when(_is_gap(), candidate_sizes).otherwise(F.array("size"))
    return (
        pending.filter(F.col("size") >= shortest).withColumn(
            "offered", F.explode(sizes)
        ),
        candidate_counts,
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the chunks plus one gap per open sequence, reduced by the size of its newly assigned chunks.

    Each group holds either one sequence's chunks (at most ``capacity`` rows) or a single pending chunk.
    """
    chunk = F.when(~_is_gap(), F.struct("piece", "size"))
    grouped = matched.groupBy(
        "sequence", F.when(F.col("sequence").isNull(), F.col("piece")).alias("waiting")
    )
    free_space = F.coalesce(F.max(F.when(_is_gap(), F.col("size"))), F.lit(capacity))
    remaining_space = free_space - F.coalesce(F.sum(chunk["size"]), F.lit(0))
    gap = F.struct(
        F.lit(None).cast("long").alias("piece"), F.col("left").cast("int").alias("size")
    )
    entries = F.when(F.col("sequence").isNull(), F.col("pieces")).otherwise(
        F.array_append("pieces", gap)
    )
    updated = grouped.agg(
        F.collect_list(chunk).alias("pieces"), remaining_space.alias("left")
    )
    return updated.select("sequence", F.inline(entries)).select(
        "piece", "sequence", "size"
    )
