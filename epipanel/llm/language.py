"""Language identification using a single bit-sliced Bloom filter of character n-grams.

Each slot stores one bit per language, so the bitwise AND of an n-gram's slots identifies all
languages that contain it. The predicted language is the one with the highest n-gram hit rate
after correcting for each language's false positive rate.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import literal_array
from epipanel.llm.batches import map_text_batches, aggregate_text_batches
from epipanel.llm.ragged import distinct
from epipanel.llm.tables import drawn
from epipanel.sources.scratch import workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 5

# Long texts are processed in blocks of this many characters. Block boundaries act as word boundaries.
BLOCK_CHARS = 1 << 16

# Each half of an n-gram's 64-bit hash selects one slot.
PROBE_SHIFTS = (0, 32)

TRAINING_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter where bit ``i % 8`` of ``planes[i // 8, slot]`` represents ``languages[i]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], planes: np.ndarray) -> "LanguageFilter":
        """Create a filter, deriving each language's false positive rate from the fill ratio of its bit slice."""
        set_bit_counts = [
            np.count_nonzero(planes[i // 8] & (1 << i % 8))
            for i in range(len(languages))
        ]
        return cls(
            languages,
            planes,
            (np.array(set_bit_counts) / planes.shape[1]) ** len(PROBE_SHIFTS),
        )

    def predict(self, texts: pa.Array) -> tuple[tuple[str, ...], tuple[float, ...]]:
        """Return the predicted language and score for each text."""
        mask_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        return tuple(
            zip(
                *(self._best(text, mask_to_bits) for text in texts.to_pylist()),
                strict=True,
            )
        )

    def _best(self, text: str, mask_to_bits: np.ndarray) -> tuple[str, float]:
        mask_counts = np.zeros((len(self.planes), 256), np.int64)
        num_ngrams = 0
        for ngram_hashes in _iter_ngram_hash_blocks(text):
            first_slots, second_slots = (
                (ngram_hashes >> shift) & (self.planes.shape[1] - 1)
                for shift in PROBE_SHIFTS
            )
            for counts, plane in zip(mask_counts, self.planes, strict=True):
                counts += np.bincount(
                    plane.take(first_slots) & plane.take(second_slots), minlength=256
                )
            num_ngrams += len(ngram_hashes)
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0
        hits = (mask_counts @ mask_to_bits).ravel()[: len(self.languages)]
        fp_rates = self.false_positive_rates
        scores = np.maximum(hits / num_ngrams - fp_rates, 0) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return self.languages[scores.argmax()], scores.max()


def fit_languages(
    labelled_df: DataFrame,
    documents_per_language: int = 5_000,
    slot_bits: int = 21,
    min_frequency_ratio: float = 0.4,
) -> LanguageFilter:
    """Fit a Bloom filter with ``2 ** slot_bits`` slots on the ``text`` and ``lang`` columns.

    Samples about ``documents_per_language`` documents per language by ``doc_id``, or all of them if
    there are fewer. Rows with a null ``lang`` or no letters contribute no n-grams, and duplicates
    count once. Because documents can quote other languages, an n-gram is added for a language only
    if its frequency there is at least ``min_frequency_ratio`` times its highest frequency in any
    language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A filter holds at most {MAX_LANGUAGES} languages")
    planes = np.zeros((-(-len(doc_counts) // 8), 1 << slot_bits), np.uint8)
    if doc_counts:
        language_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        sample_fractions = literal_array(
            (documents_per_language / count for count in doc_counts.values()), "double"
        )
        sample_df = labelled_df.filter(
            drawn(F.get(sample_fractions, language_index), "doc_id")
        ).select("text", language_index.alias("language"))
        slots = _build_filter_slots(
            sample_df.distinct(), len(doc_counts), slot_bits, min_frequency_ratio
        )
        planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
            "mask"
        ].to_numpy()
    return LanguageFilter.of(list(doc_counts), planes)


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (that language's corrected n-gram hit rate).

    Predictions use the full text and no other column. Text that is null or has no letters gets
    ``und`` with score 0, as does all text if the model has no languages. Ties are broken by
    ascending language name. Duplicate rows are preserved; other columns are ignored.
    """
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageFilter,
    wanted: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows, unchanged, in a ``wanted`` language (default: any in the model) that score at least ``min_score``."""
    prediction = _predict_language(model)
    allowed_languages = [
        name for name in model.languages if wanted is None or name in wanted
    ]
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageFilter) -> Column:
    return map_text_batches("text", model.predict, "lang_pred string, score double")


def _build_filter_slots(
    sample_df: DataFrame, languages: int, slot_bits: int, min_frequency_ratio: float
) -> pa.Table:
    """Collect one row per nonzero byte of the filter, so the row count is bounded by the filter size."""
    partial_counts_df = aggregate_text_batches(
        sample_df,
        _count_ngrams,
        "gram long, language int, seen long",
        TRAINING_BATCH_BYTES,
    )
    with workspace(sample_df.sparkSession, "grams") as materialize:
        counts_df = materialize(
            partial_counts_df.groupBy("gram", "language").agg(
                F.sum("seen").alias("seen")
            )
        )
        totals_by_language = dict(counts_df.groupBy("language").sum("seen").collect())
        language_total = F.get(
            literal_array(
                (totals_by_language.get(i, 1) for i in range(languages)), "long"
            ),
            "language",
        )
        frequency = F.col("seen") / language_total
        meets_threshold = frequency >= min_frequency_ratio * F.max(frequency).over(
            Window.partitionBy("gram")
        )
        probes = [
            F.shiftright("gram", shift).bitwiseAND((1 << slot_bits) - 1)
            for shift in PROBE_SHIFTS
        ]
        selected_ngrams_df = counts_df.withColumn("typical", meets_threshold).filter(
            "typical"
        )
        bits_df = selected_ngrams_df.select(
            "language",
            F.shiftright("language", 3).alias("plane"),
            F.explode(F.array(*probes)),
        )
        mask = F.bit_or(F.expr("shiftleft(1, language % 8)"))
        return (
            bits_df.groupBy("plane", F.col("col").alias("slot"))
            .agg(mask.alias("mask"))
            .toArrow()
        )


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> list[np.ndarray]:
    """Count the text blocks that contain each n-gram, grouped by language."""
    hashes_by_language: dict[int, list[np.ndarray]] = {}
    for text, language in zip(texts.to_pylist(), languages.to_pylist(), strict=True):
        hashes_by_language.setdefault(language, [np.empty(0, np.int64)]).extend(
            map(distinct, _iter_ngram_hash_blocks(text))
        )
    language_counts = []
    for language, blocks in hashes_by_language.items():
        ngram_hashes, counts = np.unique(np.concatenate(blocks), return_counts=True)
        language_counts.append(
            (ngram_hashes, np.full(len(ngram_hashes), language), counts)
        )
    return [np.concatenate(column) for column in zip(*language_counts, strict=True)]


def _iter_ngram_hash_blocks(text: str) -> Iterator[np.ndarray]:
    """Yield lowercase character n-gram hashes (n >= 2) per block, collapsing non-letter runs to one separator."""
    for start in range(0, len(text), BLOCK_CHARS):
        code_points = np.frombuffer(
            f" {text[start : start + BLOCK_CHARS].lower()} ".encode("utf-32-le"), "<u4"
        )
        is_letter = np.char.isalpha(code_points.view("<U1"))
        if not is_letter.any():
            continue
        keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        symbols = (code_points * is_letter)[keep_mask].astype(np.uint64) + 1
        hashes_by_length = [symbols * 0xD6E8FEB86659FD93]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + symbols[length:]) * 0x9E3779B97F4A7C15
            )
        hashes = np.concatenate(hashes_by_length[1:])
        yield (hashes ^ (hashes >> 43)).view(np.int64)
