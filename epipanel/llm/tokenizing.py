"""Text encoding with a ``tokenizers`` file, cached so that each distinct word is encoded only once per task."""

import os
from collections.abc import Iterator
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from epipanel.llm.batches import CACHED_BYTES, slice_by_bytes
from epipanel.llm.ragged import distinct, sizes_to_offsets, ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each task caches the first fragments it sees, which include the frequent ones.
MAX_KNOWN_FRAGMENTS = 500_000
MAX_CACHED_IDS = 4_000_000

FRAGMENTS_PER_CALL = 2_000

# One character from each character class that the fragment splitter distinguishes.
PROBE_CHARACTERS = "sé1'., \n\N{NO-BREAK SPACE}"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Caching encoder that matches whole-text tokenization without added special tokens, truncation or padding.

    Texts are split into fragments at the tokenizer's own pre-tokenization boundaries, and only cache
    misses are sent to the tokenizer. Splitting is first validated on every short string of probe
    characters; if the token ids differ, the encoder falls back to tokenizing whole texts.

    The tokenizer file is read when the encoder is constructed. Each task gets a copy of the encoder.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._reset()
        self.special_strings = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_texts = True
        self.cuts_texts = self._agrees_on_probes()
        self._reset()

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily."""
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text."""
        fragment_indices = self._numbered_fragments(texts)
        ids = self._ids
        sizes = self._sizes
        starts = sizes_to_offsets(self._sizes)
        return (
            ids[ranges(starts[indices], sizes[indices])] for indices in fragment_indices
        )

    def count(self, texts: pa.Array) -> list[int]:
        """Return the token count of each text."""
        return [
            self._sizes[indices].sum() for indices in self._numbered_fragments(texts)
        ]

    def _reset(self) -> None:
        self._tokenizer = None
        self._known = pa.array([], pa.string())
        self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, "<u4")

    def _numbered_fragments(self, texts: pa.Array) -> list[np.ndarray]:
        """Add unseen fragments to the cache and return the cache indices of each text's fragments."""
        num_cached = int(
            np.searchsorted(
                np.cumsum(self._sizes[:MAX_KNOWN_FRAGMENTS]), MAX_CACHED_IDS
            )
        )
        chunks = [
            _split_fragments(texts[chunk], self.cuts_texts)
            for chunk in slice_by_bytes(texts, CACHED_BYTES)
        ]
        encoded = pa.concat_arrays(
            [self._known[:num_cached], *(fragments for fragments, _ in chunks)]
        ).dictionary_encode()
        sizes = [self._sizes[:num_cached]]
        ids = [self._ids[: self._sizes[:num_cached].sum()]]
        for start in range(num_cached, len(encoded.dictionary), FRAGMENTS_PER_CALL):
            id_lists = self._id_lists(
                encoded.dictionary[start : start + FRAGMENTS_PER_CALL]
            )
            sizes.append(np.fromiter(map(len, id_lists), np.int32))
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
        self._known, self._sizes, self._ids = (
            encoded.dictionary,
            np.concatenate(sizes),
            np.concatenate(ids),
        )
        text_offsets = num_cached + sizes_to_offsets(
            [count for _, counts in chunks for count in counts]
        )
        return np.split(encoded.indices.to_numpy(), text_offsets)[1:-1]

    def _id_lists(self, texts: pa.Array) -> list[list[int]]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _agrees_on_probes(self) -> bool:
        affixes = ["", *PROBE_CHARACTERS]
        combinations = chain(
            product(PROBE_CHARACTERS, repeat=4),
            product("s", affixes, self.special_strings, affixes, "s"),
        )
        probes = pa.array(["".join(parts) for parts in combinations])
        return [ids.tolist() for ids in self.encode(probes)] == self._id_lists(probes)


def _split_fragments(texts: pa.Array, split: bool) -> tuple[pa.Array, list[int]]:
    """Return the flattened fragments of all texts and the fragment count per text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    offsets = distinct(
        np.concatenate(
            [text_offsets, _find_split_offsets(data)] if split else [text_offsets]
        ).astype(np.int32)
    )
    fragments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return fragments, np.diff(np.searchsorted(offsets, text_offsets)).tolist()


def _find_split_offsets(data: bytes) -> np.ndarray:
    """Return byte offsets before a whitespace run, after a lone newline, and between a letter and a comma or period.

    In UTF-8, non-ASCII whitespace starts with C2 or E1-E3, and its second-to-last byte is C2, 80, 81, 9A or A0.
    Text is never split next to a character that could be such whitespace.
    """
    padded = np.frombuffer(data + b"\0\0", np.uint8)
    positions = np.flatnonzero(
        (padded == 0x20) | (padded == 0x0A) | (padded == 0x2C) | (padded == 0x2E)
    )
    second_prev_byte, prev_byte, current_byte, next_byte = (
        padded[positions + shift] for shift in (-2, -1, 0, 1)
    )

    def is_in(values: np.ndarray, members: bytes) -> np.ndarray:
        return np.logical_or.reduce([values == member for member in members])

    follows_non_space = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~is_in(second_prev_byte, b"\xc2\x80\x81\x9a\xa0")
    )
    precedes_non_space = (next_byte > 0x20) & ~is_in(next_byte, b"\xc2\xe1\xe2\xe3")
    follows_letter = (prev_byte >= 0x61) & (prev_byte <= 0x7A)
    split_before = np.where(current_byte <= 0x20, follows_non_space, follows_letter)
    return np.concatenate(
        [
            positions[split_before],
            positions[(current_byte == 0x0A) & follows_non_space & precedes_non_space]
            + 1,
        ]
    )
