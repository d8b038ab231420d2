"""Detect and remove benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is then looked up in every shard to find its
longest exact match and the match location. The corpus is never shuffled.

Words are delimited by ASCII punctuation, whitespace and control characters. Matching is
case-insensitive for ASCII letters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.batches import map_text_batches, aggregate_text_batches
from epipanel.llm.ragged import (
    distinct,
    list_array,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
)
from epipanel.llm.suffix_array import ABSENT, SuffixArray, SuffixSearch
from epipanel.llm.tables import passthrough_struct
from epipanel.llm.words import PUNCTUATION_TABLE, Words
from epipanel.sources.scratch import stage

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Approximate size of the benchmark text held per task. Larger benchmarks need one corpus scan per block.
BLOCK_BYTES = 8 << 20

_HITS_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, length long, item_start long, doc_id long, doc_start long"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find n-grams from ``benchmark`` (``item_id``, ``text``) in ``documents`` (``doc_id``, ``text``).

    Each n-gram is ``window`` consecutive words of an item, or the entire item if it is shorter.
    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by
    a match), ``spans`` (matched word ranges, end-exclusive), ``item_ids`` (as sorted strings) and
    ``contaminated``.

    Null or empty text in either input has no words. Duplicate item IDs are listed once. Items with a
    null ID still match but are omitted from ``item_ids``. Duplicate documents are preserved, and
    other columns are ignored. An empty benchmark produces no matches.
    """
    flagged_df = _flag_contaminated(
        documents.select("doc_id", "text"),
        benchmark,
        window,
        words_per_hit,
        block_bytes,
    )
    return flagged_df.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    return (
        _flag_contaminated(documents, benchmark, window, words_per_hit, block_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match for each benchmark item that shares a word with the corpus.

    Returns ``item_id`` (as a string), ``length`` in words, ``item_start``, ``doc_id`` and
    ``doc_start``. Ties are broken by the last three columns in ascending order. Documents with a
    null ID are excluded.
    """
    texts_df = documents.filter(F.col("doc_id").isNotNull()).select("text", "doc_id")
    blocks = _blocks(benchmark, block_bytes)
    sort_key = F.struct(-F.col("length"), "item_start", "doc_id", "doc_start")
    longest_match = F.min_by(
        F.struct("length", "item_start", "doc_id", "doc_start"), sort_key
    ).alias("best")

    def select_longest_per_item(matches_df: DataFrame) -> DataFrame:
        return (
            matches_df.groupBy("item_id").agg(longest_match).select("item_id", "best.*")
        )

    match_dfs = [
        stage(
            select_longest_per_item(
                aggregate_text_batches(
                    texts_df, block.longest_in, _LONGEST_MATCH_SCHEMA
                )
            ),
            "matches",
        )
        for block in blocks
    ]
    return select_longest_per_item(reduce(DataFrame.union, match_dfs))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items. Query positions count every word plus one sentinel after each item."""

    ids: list[str | None]
    words: pa.Array
    offsets: np.ndarray

    def windows_in(self, texts: pa.Array, window: int) -> list:
        """Return the word count, matched spans and matching item IDs for each text in a shard."""
        search, doc_offsets = self._search(texts)
        item_indices, query_positions, suffix_lengths = self._suffixes()
        window_lengths = np.minimum(np.diff(self.offsets), window)[item_indices]
        has_match = search.longest(query_positions, suffix_lengths)[0] >= window_lengths
        unique_windows, inverse_indices = np.unique(
            search.longest(query_positions[has_match], window_lengths[has_match]),
            axis=1,
            return_inverse=True,
        )
        match_lengths, low, high = unique_windows
        match_starts = search.shard.order[ranges(low, high - low)]
        window_indices = np.repeat(np.arange(len(low)), high - low)

        item_ids_by_window: list[set] = [set() for _ in low]
        for window_index, item_index in zip(
            inverse_indices.ravel().tolist(),
            item_indices[has_match].tolist(),
            strict=True,
        ):
            item_ids_by_window[window_index].add(self.ids[item_index])
        item_ids_by_doc: list[set] = [set() for _ in range(len(texts))]
        for doc_window_key in distinct(
            (np.searchsorted(doc_offsets, match_starts, "right") - 1) << 32
            | window_indices
        ).tolist():
            item_ids_by_doc[doc_window_key >> 32] |= item_ids_by_window[
                doc_window_key & 0xFFFFFFFF
            ]
        spans = _merge_covered_spans(
            match_starts, match_starts + match_lengths[window_indices], doc_offsets
        )
        return [
            np.diff(doc_offsets) - 1,
            spans,
            [list(ids - {None}) for ids in item_ids_by_doc],
        ]

    def longest_in(self, texts: pa.Array, doc_ids: pa.Array) -> list:
        """Return each item's longest match in a shard and the location of its first occurrence."""
        search, doc_offsets = self._search(texts)
        item_indices, query_positions, suffix_lengths = self._suffixes()
        match_lengths, low, high = search.longest(query_positions, suffix_lengths)
        best_suffixes = np.lexsort((query_positions, -match_lengths, item_indices))[
            run_start_mask(item_indices)
        ]
        best_suffixes = best_suffixes[match_lengths[best_suffixes] > 0]
        doc_indices = offsets_to_parent_indices(doc_offsets)[search.shard.order]
        suffix_doc_ids = doc_ids.to_numpy()[doc_indices]
        doc_positions = search.shard.order - doc_offsets[doc_indices]
        location_order = np.lexsort((doc_positions, suffix_doc_ids))
        location_ranks = np.argsort(location_order)
        first_matches = location_order[
            [
                location_ranks[start:end].min()
                for start, end in zip(
                    low[best_suffixes], high[best_suffixes], strict=True
                )
            ]
        ]
        item_ids = [self.ids[item_index] for item_index in item_indices[best_suffixes]]
        return [
            item_ids,
            match_lengths[best_suffixes],
            best_suffixes - self.offsets[item_indices[best_suffixes]],
            suffix_doc_ids[first_matches],
            doc_positions[first_matches],
        ]

    def _suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, query position and length of every suffix."""
        item_indices = offsets_to_parent_indices(self.offsets)
        word_indices = np.arange(len(self.words))
        return (
            item_indices,
            word_indices + item_indices,
            self.offsets[item_indices + 1] - word_indices,
        )

    def _search(self, texts: pa.Array) -> tuple[SuffixSearch, np.ndarray]:
        """Build a suffix array search over a shard and return it with each text's offset in the shard."""
        words = Words.of(texts, PUNCTUATION_TABLE)
        symbols = (
            pa.concat_arrays([self.words, words.strings()])
            .dictionary_encode()
            .indices.to_numpy()
        )
        query = np.insert(symbols[: len(self.words)], self.offsets[1:], ABSENT)
        shard = np.insert(
            symbols[len(self.words) :],
            words.offsets[1:],
            ABSENT - 1 - np.arange(len(texts)),
        )
        depth = int(np.diff(self.offsets).max(initial=1))
        return SuffixSearch(
            SuffixArray(shard, depth), query
        ), words.offsets + np.arange(len(texts) + 1)


def _merge_covered_spans(
    match_starts: np.ndarray, match_ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent ranges of shard positions into document-relative spans."""
    coverage_deltas = np.bincount(
        match_starts, minlength=doc_offsets[-1]
    ) - np.bincount(match_ends, minlength=doc_offsets[-1])
    boundaries = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    span_offsets = np.searchsorted(boundaries[0::2], doc_offsets)
    doc_starts = doc_offsets[offsets_to_parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [boundaries[0::2] - doc_starts, boundaries[1::2] - doc_starts], ["start", "end"]
    )
    return list_array(span_offsets, spans)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_BenchmarkBlock]:
    """Deduplicate the items and collect them in blocks of about ``block_bytes``. Yields at least one block."""
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    for block_index in range(num_blocks):
        block = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).toArrow()
        words = Words.of(block["text"], PUNCTUATION_TABLE)
        yield _BenchmarkBlock(
            block["item_id"].to_pylist(), words.strings(), words.offsets
        )


def _flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    words_per_hit: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")

    def match_block(block: _BenchmarkBlock) -> DataFrame:
        matches = map_text_batches(
            "text", lambda texts: block.windows_in(texts, window), _HITS_SCHEMA
        )
        join_key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias(
            "identity"
        )
        return documents.select(
            passthrough_struct(documents), join_key, matches.alias("found")
        ).select("row", "identity", "found.*")

    def stage_block_hits(block: _BenchmarkBlock) -> DataFrame:
        return stage(
            match_block(block).select("identity", "spans", "item_ids"), "hits"
        ).filter(F.size("spans") > 0)

    blocks = _blocks(benchmark, block_bytes)
    result_df = match_block(next(blocks))
    if extra_hit_dfs := [stage_block_hits(block) for block in blocks]:
        result_df = _merge_block_hits(result_df, reduce(DataFrame.union, extra_hit_dfs))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    result_df = result_df.withColumns(
        {"n_hit": n_hit, "item_ids": F.sort_array("item_ids")}
    )
    return result_df.withColumn(
        "contaminated",
        words_per_hit * F.col("n_hit") >= F.greatest("n_words", F.lit(1)),
    )


def _merge_block_hits(base_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge in hits from the remaining blocks, which contribute at most one row per document and block."""
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("spans", "item_ids")
    ]
    joined_df = base_df.join(
        hits_df.groupBy("identity").agg(*agg_exprs), "identity", "left"
    )
    spans, item_ids = (
        F.array_union(name, F.coalesce(f"more_{name}", name))
        for name in ("spans", "item_ids")
    )

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged_spans).otherwise(
            F.array_append(acc, span)
        )

    empty_spans = F.array().cast(base_df.schema["spans"].dataType)
    return joined_df.withColumns(
        {
            "spans": F.aggregate(F.sort_array(spans), empty_spans, merge_span),
            "item_ids": item_ids,
        }
    )
