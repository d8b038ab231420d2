"""MinHash LSH banding, odd sketches (Mitzenmacher, Pagh and Pham, 2014), and per-tile document comparison."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from epipanel.llm.ragged import list_array, ranges, stack_lists
from epipanel.llm.words import mix64, generate_odd_multipliers, compute_shingle_sets

SAMPLES = 256
ODD_SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold shares no band. It is lower for more similar pairs.
FALSE_NEGATIVE_PROBABILITY = 1e-6

# Odd sketches prune a pair before exact comparison only if it is this many standard errors below the threshold.
MARGIN_STD_ERRORS = 6

# The high bits of a bucket ID hold the band index, so a document's bucket IDs are in ascending order.
BAND_SHIFT = 55

SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHasher:
    """Sketches sets of ``width``-word shingles to find pairs that meet a Jaccard threshold of ``percent``."""

    percent: int
    width: int

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The similarity must be from 10 to 100 per cent, and a shingle at least one word"
            )

    @property
    def band_shape(self) -> tuple[int, int]:
        """Return the band count and rows per band for the longest bands that satisfy ``FALSE_NEGATIVE_PROBABILITY``."""
        shapes = ((SAMPLES // rows, rows) for rows in range(SAMPLES, 0, -1))
        threshold = self.percent / 100
        return next(
            (bands, rows)
            for bands, rows in shapes
            if (1 - threshold**rows) ** bands <= FALSE_NEGATIVE_PROBABILITY
        )

    @property
    def max_odd_distance(self) -> int:
        """Return the maximum plausible Hamming distance between the odd sketches of a pair at the threshold.

        Each mismatch between the two MinHash signatures flips two bits, and flips of the same bit cancel.
        """
        jaccard_distance = 1 - self.percent / 100
        expected_flips = 2 * SAMPLES * jaccard_distance
        flips_variance = 4 * SAMPLES * jaccard_distance * (1 - jaccard_distance)
        slope = math.exp(-2 * expected_flips / ODD_SKETCH_BITS)
        collision_variance = (
            ODD_SKETCH_BITS * (1 - slope**2) / 4 - expected_flips * slope**2
        )
        std_error = math.sqrt(slope**2 * flips_variance + collision_variance)
        return math.ceil(
            ODD_SKETCH_BITS * (1 - slope) / 2 + MARGIN_STD_ERRORS * std_error
        )

    def sketches(self, texts: pa.Array) -> list:
        """Return each text's distinct shingle count, 128-bit shingle set digest, bucket per band and odd sketch."""
        return self._sketched(compute_shingle_sets(texts, self.width))

    def profiles(self, texts: pa.Array) -> list:
        """Return the output of ``sketches`` plus each text's shingle set."""
        shingle_sets = compute_shingle_sets(texts, self.width)
        return [
            *self._sketched(shingle_sets),
            stack_lists([shingles.view(np.int64) for shingles in shingle_sets]),
        ]

    def _sketched(self, shingle_sets: list[np.ndarray]) -> list:
        permutations = generate_odd_multipliers(SAMPLES, seed=2).astype(np.uint32)
        signatures = np.full((len(shingle_sets), SAMPLES), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            hashes32 = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(hashes32), SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    (hashes32[start : start + SHINGLES_PER_STEP] * permutations).min(
                        axis=0
                    ),
                    out=signature,
                )
        salted_hashes = mix64(signatures + generate_odd_multipliers(SAMPLES, seed=3))

        bands, rows = self.band_shape
        band_hashes = (
            mix64(salted_hashes[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2))
            >> 64 - BAND_SHIFT
        )
        buckets = band_hashes.view(np.int64) | np.arange(bands) << BAND_SHIFT
        bit_indices = (salted_hashes % ODD_SKETCH_BITS).view(
            np.int64
        ) + ODD_SKETCH_BITS * np.arange(len(shingle_sets))[:, None]
        odd_sketches = np.packbits(
            np.bincount(
                bit_indices.ravel(), minlength=ODD_SKETCH_BITS * len(shingle_sets)
            )
            % 2
            == 1
        ).view(np.int64)
        row_offsets = np.arange(len(shingle_sets) + 1)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            list_array(row_offsets * bands, buckets.ravel()),
            list_array(row_offsets * ODD_SKETCH_BITS // 64, odd_sketches),
        ]

    def links_in_tile(self, key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest connecting the ``label`` values of similar documents in a tile.

        ``key`` identifies a bucket and two of its blocks. A pair is skipped if it is already connected,
        is pruned by its set sizes or odd sketches, or shared a bucket in an earlier band.
        """
        bucket, left_block, right_block = (part.as_py() for part in key)
        labels, components = np.unique(tile["label"].to_numpy(), return_inverse=True)
        blocks = tile["block"].to_numpy()
        odd_sketches, buckets = (_to_matrix(tile[name]) for name in ("odd", "buckets"))
        earlier_buckets = buckets[:, : bucket >> BAND_SHIFT]
        shingle_sets = _TileSets(tile["shingles"].combine_chunks())
        right_indices = np.flatnonzero(blocks == right_block)
        max_distance = self.max_odd_distance

        edges = []
        for doc_index in np.flatnonzero(blocks == left_block):
            candidates = (
                right_indices[right_indices > doc_index]
                if left_block == right_block
                else right_indices
            )
            candidates = candidates[components[candidates] != components[doc_index]]
            candidates = candidates[
                np.bitwise_count(
                    odd_sketches[candidates] ^ odd_sketches[doc_index]
                ).sum(axis=1)
                <= max_distance
            ]
            candidates = candidates[
                ~(earlier_buckets[candidates] == earlier_buckets[doc_index]).any(axis=1)
            ]
            if len(candidates):
                for component in set(
                    components[
                        shingle_sets.similar(doc_index, candidates, self.percent)
                    ].tolist()
                ):
                    edges.append((components[doc_index], component))
                    components[components == component] = components[doc_index]
        endpoints = labels[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


class _TileSets:
    """Computes exact set intersections in a tile, using a boolean mask over lazily dictionary-encoded shingles."""

    def __init__(self, shingles: pa.ListArray) -> None:
        self._shingles = shingles
        self._numbers = None
        self._marks = None
        offsets = shingles.offsets.to_numpy().astype(np.int64)
        self._starts = offsets[:-1] - offsets[0]
        self._sizes = np.diff(offsets)

    def similar(
        self, doc_index: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the set at ``doc_index`` meets the ``percent`` threshold."""
        doc_size = self._sizes[doc_index]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(doc_size, candidate_sizes)
            >= percent * np.maximum(doc_size, candidate_sizes)
        ]
        if not len(candidates):
            return candidates
        if self._numbers is None:
            encoded = self._shingles.flatten().dictionary_encode()
            self._numbers, self._marks = encoded.indices.to_numpy(), np.zeros(
                len(encoded.dictionary), bool
            )
        doc_shingle_ids = self._numbers[
            self._starts[doc_index] : self._starts[doc_index] + doc_size
        ]
        candidate_sizes = self._sizes[candidates]
        self._marks[doc_shingle_ids] = True
        is_shared = self._marks[
            self._numbers[ranges(self._starts[candidates], candidate_sizes)]
        ]
        self._marks[doc_shingle_ids] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= percent * (doc_size + candidate_sizes - intersection_sizes)
        ]


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(lists), -1)
    )
