"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

A tokenizer needs on the order of a hundred bytes of memory per character, so long texts are encoded
in overlapping chunks. Chunk boundaries are arbitrary, so the first and last words of a chunk may be
tokenized incorrectly. Adjacent chunks are spliced at a complete word that both tokenize identically.
This is safe because subwords never cross a word boundary, the left chunk is correct up to that point
by induction, and pre-tokenization has no lookbehind, so the right chunk is correct from that point on.
If the overlap contains no such word, it is doubled until it does or reaches the end of the text.
"""

import unicodedata
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.batches import map_text_batches
from epipanel.llm.tokenizing import Encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Maximum pre-tokenizer lookahead, needed for contractions such as 'll.
LOOKAHEAD_CHARS = 4


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    limit: int = 2048,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count the tokens in each ``text`` as if it were tokenized in one pass, without adding special tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``, and the number of chunk
    ``splices`` and overlap ``widenings``. Requires no shuffle. Null texts are treated as empty. Each
    input row produces one output row, regardless of its ID; other columns are ignored.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    counter = ChunkedCounter(Encoder(tokenizer_file), chunk_chars, overlap_chars)
    counts_col = map_text_batches(
        "text",
        counter.count_batch,
        "n_bytes long, n_tokens long, splices int, widenings int",
    )
    return documents.select("doc_id", counts_col.alias("counted")).select(
        "doc_id",
        "counted.n_bytes",
        "counted.n_tokens",
        (F.col("counted.n_tokens") > limit).alias("over_limit"),
        "counted.splices",
        "counted.widenings",
    )


class Chunk:
    """The tokens of ``text[start:end]``, with their offsets."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.text = text
        self.start = start
        self.end = min(end, len(text))
        self.tokens = encoder.tokenizer.encode(
            text[start:end], add_special_tokens=False
        )

    def whole_words(self, min_offset: int, max_offset: int) -> dict[tuple, int]:
        """Map each complete word's ``(offset, next word offset, *token IDs)`` to the index of its first token.

        Both are character offsets in the full text, between ``min_offset`` and ``max_offset`` inclusive.
        """
        offsets = {}
        for token_index in range(
            self._first_token_from(min_offset), self._first_token_from(max_offset + 1)
        ):
            if token_index and self._opens_word(token_index):
                offsets[token_index] = self._place(token_index)
        token_ids = self.tokens.ids
        return {
            (offsets[start], offsets[end], *token_ids[start:end]): start
            for start, end in pairwise(offsets)
        }

    def _place(self, token_index: int) -> int:
        return self.start + self.tokens.token_to_chars(token_index)[0]

    def _first_token_from(self, offset: int) -> int:
        return bisect_left(range(len(self.tokens)), offset, key=self._place)

    def _opens_word(self, token_index: int) -> bool:
        """Return whether the token starts a word.

        Normalization can split one character into two words or merge a combining mark with its base
        letter. Neither counts as a word boundary.
        """
        return (
            self.tokens.token_to_word(token_index)
            != self.tokens.token_to_word(token_index - 1)
            and self.tokens.token_to_chars(token_index)[0]
            >= self.tokens.token_to_chars(token_index - 1)[1]
            and not any(
                map(
                    unicodedata.combining,
                    self.text[self._place(token_index) : self._place(token_index) + 1],
                )
            )
        )


@dataclass(frozen=True)
class ChunkedCounter:
    """Token counter that encodes each text in chunks of about ``chunk_chars`` characters."""

    encoder: Encoder
    chunk_chars: int
    overlap_chars: int

    def count_batch(self, texts: pa.Array) -> list:
        """Return the byte, token, splice and widening counts of each text. Single-chunk texts need no offsets."""
        is_long = pc.utf8_length(texts).to_numpy() > self.chunk_chars
        counts = np.zeros((3, len(texts)), np.int64)
        counts[0, ~is_long] = self.encoder.count(texts.filter(~is_long))
        for row in np.flatnonzero(is_long):
            counts[:, row] = self.count_spliced(texts[row].as_py())
        return [pc.binary_length(texts), *counts]

    def count_spliced(self, text: str) -> tuple[int, int, int]:
        """Return the token, splice and widening counts of a single text."""
        n_tokens = n_splices = n_widenings = 0
        left = Chunk(self.encoder, text, 0, self.chunk_chars)
        overlap_start = left.end - self.overlap_chars
        while left.end < len(text):
            right = Chunk(
                self.encoder, text, overlap_start, left.end + self.chunk_chars
            )
            if splice_point := self._common_word(left, right):
                n_tokens += splice_point[0] - splice_point[1]
                left = right
                overlap_start = right.end - self.overlap_chars
                n_splices += 1
            else:
                left = Chunk(
                    self.encoder,
                    text,
                    left.start,
                    overlap_start + 2 * (left.end - overlap_start),
                )
                n_widenings += 1
        return n_tokens + len(left.tokens), n_splices, n_widenings

    def _common_word(self, left: Chunk, right: Chunk) -> tuple[int, int] | None:
        """Find a word that both chunks tokenize identically and return its first token index in each, or ``None``.

        Skips a margin at both ends of the overlap, where a special token may have been truncated.
        """
        margin = (
            max(map(len, self.encoder.special_strings), default=0) + LOOKAHEAD_CHARS
        )
        left_words, right_words = (
            chunk.whole_words(right.start + margin, left.end - margin)
            for chunk in (left, right)
        )
        return next(
            (
                (token_index, right_words[word])
                for word, token_index in left_words.items()
                if word in right_words
            ),
            None,
        )
