"""Vectorized word splitting and shingling over the bytes of a text batch, avoiding a Python loop over words."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from epipanel.llm.ragged import distinct, sizes_to_offsets

SPACE = 0x20

# Hashing is vectorized, eight bytes at a time, for words up to this size. Longer words are hashed individually.
SHORT_WORD_BYTES = 32


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII and maps the ``separators`` regex class to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15 + seed) | 1
    )


@dataclass(frozen=True)
class Words:
    """Word spans in ``data`` for a batch of texts. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split texts into words using a table from ``build_translation_table``."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(data, starts, boundaries[1::2] - boundaries[0::2], offsets)

    @classmethod
    def of_any_script(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercased runs of Unicode letters, marks and digits."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls.of(normalized, PUNCTUATION_TABLE)

    def strings(self) -> pa.Array:
        """Return all words as a string array."""
        buffers = pa.py_buffer(sizes_to_offsets(self.sizes)), pa.py_buffer(
            self.data.translate(None, b" ")
        )
        return pa.LargeStringArray.from_buffers(len(self.sizes), *buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

        def read_blocks(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                blocks[self.starts[indices] + offset]
                & masks[np.minimum(self.sizes[indices] - offset, 8)]
            )

        hashes = mix64(
            mix64(self.sizes.astype(np.uint64)) ^ read_blocks(slice(None), 0)
        )
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = np.flatnonzero(self.sizes > offset)
            hashes[remaining] = mix64(
                hashes[remaining] ^ read_blocks(remaining, offset)
            )
        for i in np.flatnonzero(self.sizes > SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.starts[i] + self.sizes[i]]
            )
        return hashes


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on whitespace and ASCII-lowercased. A text with fewer than ``width`` words yields
    a single shingle of all its words, and a text without words yields none.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    multipliers = generate_odd_multipliers(width, seed=1)
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = mix64(
        sum(hashes[i : i + num_shingles] * multipliers[i] for i in range(width))
    )

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return distinct(shingles[start : end - width + 1])
        return mix64(
            (hashes[start:end] * multipliers[: end - start]).sum(keepdims=True)
        )[: end - start]

    return [
        get_shingle_set(start, end) for start, end in pairwise(words.offsets.tolist())
    ]
