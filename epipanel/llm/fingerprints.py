"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch holds the ``k`` smallest hashes of a text's word shingles in ascending order. The ``k``
smallest hashes of a union all appear in the input sketches, so merging is lossless. These hashes are
a uniform sample of the union, which the estimators below rely on. Estimates are exact with fewer than
``k`` shingles. Sketches can be compared or merged only if built with the same ``k`` and shingle width.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.batches import CACHED_BYTES, map_text_batches
from epipanel.llm.ragged import stack_lists
from epipanel.llm.words import compute_shingle_sets

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HEX_DIGITS = 15
HASH_BITS = 4 * HEX_DIGITS


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full text.

    Words are split on whitespace and ASCII letters are lowercased. Text with fewer than ``width``
    words forms a single shingle. Text that is null or has no words produces an empty sketch.
    """

    def compute_bottom_k(texts: pa.Array) -> list[pa.Array]:
        return [
            stack_lists(
                [
                    (shingles[:k] >> 64 - HASH_BITS).view(np.int64)
                    for shingles in compute_shingle_sets(texts, width)
                ]
            )
        ]

    return map_text_batches(text, compute_bottom_k, "hashes array<long>", CACHED_BYTES)[
        "hashes"
    ]


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Sketch each row's ``text`` and return ``doc_id``, ``sketch``, a hex ``fingerprint`` and ``n_shingles``.

    Requires no shuffle. Duplicate rows are preserved; other columns are ignored.
    """
    sketches_df = documents.select("doc_id", sketch("text", k, width).alias("sketch"))
    return sketches_df.withColumns(
        {
            "fingerprint": to_hex("sketch"),
            "n_shingles": estimate_distinct_shingles("sketch", k),
        }
    )


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge the ``sketch`` column by ``key``, such as a source or the ID of a multi-part document.

    Null keys form their own group, and null sketches contribute no hashes. Each task emits only
    its ``k`` smallest hashes per key, so skewed keys are safe.
    """
    hashes_df = df.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    hash_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("place", hash_rank).filter(F.col("place") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative standard error of ``1 / sqrt(k - 2)``."""
    estimate = (k - 1) * float(1 << HASH_BITS) / (F.get(hashes, k - 1) + 1)
    return F.coalesce(estimate, F.size(hashes).cast("double"))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    sample = merge(left, right, k)
    return _overlap_ratio(
        F.array_intersect(F.array_intersect(left, right), sample), sample
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``, using the hash range both sketches cover.

    Returns 1 if ``query`` is empty. Returns null if the ``reference`` set is so much larger that
    no ``query`` hash falls within the range of its sketch.
    """
    hash_threshold = F.coalesce(F.get(reference, k - 1), F.lit(1 << HASH_BITS))
    sample = F.filter(query, lambda value: value <= hash_threshold)
    return F.when(
        (F.size(query) == 0) | (F.size(sample) > 0),
        _overlap_ratio(F.array_intersect(query, reference), sample),
    )


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a lowercase hex string with a fixed number of digits per hash."""
    return F.array_join(
        F.transform(
            hashes, lambda value: F.lpad(F.lower(F.hex(value)), HEX_DIGITS, "0")
        ),
        "",
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a fingerprint produced by ``to_hex`` into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _overlap_ratio(intersection: Column, sample: Column) -> Column:
    return F.when(
        intersection.isNotNull(),
        F.coalesce(F.try_divide(F.size(intersection), F.size(sample)), F.lit(1.0)),
    )
