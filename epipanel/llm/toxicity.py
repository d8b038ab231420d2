"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity over a block-max index.

Most words in a toxic text are harmless, so over the full vocabulary its nearest neighbours only share
its topic. The vocabulary is therefore limited to terms associated with toxic labels. All other words
map to a single out-of-vocabulary (OOV) term, so an isolated insult has less weight in a long text. A
term is a word or a stem (a word prefix), which groups rare variants of the same insult. Neighbour
votes are weighted by similarity and calibrated to probabilities by Platt scaling on held-out examples.
"""

from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.batches import map_text_batches, aggregate_text_batches
from epipanel.llm.block_max import BlockMaxIndex
from epipanel.llm.ragged import (
    distinct,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from epipanel.llm.tables import collect_top_rows, drawn, join_lookup
from epipanel.llm.words import Words
from epipanel.sources.scratch import workspace

STEM_LETTERS = 4
STEM_MARK = "-"

# Feature selection thresholds: a term's lift (its rate in toxic examples over its rate in clean ones)
# and its likelihood-ratio statistic (p < 0.001).
MIN_LIFT = 12
MIN_EVIDENCE = 10.83

# Fixed weight used in place of an inverse document frequency for the OOV term.
OTHER_WORDS_WEIGHT = 0.5

CALIBRATION_SHARE = 0.2

# Votes are weighted by cosine ** VOTE_POWER. DOUBT is a smoothing term that counts as a non-toxic vote,
# so distant neighbours cannot determine the result.
VOTE_POWER = 2
DOUBT = 0.5

# Prior slope and intercept of the calibration curve, and the strength of the regularization towards them.
PRIOR_CURVE = (8.0, -4.0)
PRIOR_STRENGTH = 0.1

_SCORE_SCHEMA = "score double, neighbours array<struct<doc_id: long, similarity: double, toxic: double>>, terms array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies. Term id ``len(terms)`` is reserved for the OOV term."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized ``sqrt(TF) * IDF`` vectors in CSR form: offsets, term ids and weights."""
        doc_indices, batch_term_ids, batch_terms = _extract_term_occurrences(texts)
        vocab_ids = (
            pc.index_in(batch_terms, self.terms)
            .fill_null(-1)
            .to_numpy()[batch_term_ids]
        )
        keys, counts = np.unique(
            doc_indices[vocab_ids >= 0] << 32 | vocab_ids[vocab_ids >= 0],
            return_counts=True,
        )
        word_slice = slice(len(doc_indices) // 2)
        oov_counts = np.bincount(doc_indices[word_slice][vocab_ids[word_slice] < 0])
        keys = np.append(keys, np.flatnonzero(oov_counts) << 32 | len(self.terms))
        sort_order = np.argsort(keys)
        doc_indices = keys[sort_order] >> 32
        term_ids = keys[sort_order] & 0xFFFFFFFF
        weights = np.sqrt(np.append(counts, oov_counts[oov_counts > 0])[sort_order])
        weights *= np.append(self.idf, OTHER_WORDS_WEIGHT)[term_ids]
        norms = np.sqrt(np.bincount(doc_indices, weights**2))
        return (
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            term_ids,
            weights / norms[doc_indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of deduplicated example vectors, each with its minimum id, example count and ``toxic`` fraction."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = PRIOR_CURVE

    def votes(self, texts: pa.Array) -> list:
        """Return each text's similarity-weighted toxic vote, nearest neighbours and matched vocabulary terms."""
        offsets, term_ids, weights = self.vocabulary.vectors(texts)
        # Cache the searches: most texts contain only OOV words and therefore share one vector.
        search = cache(self._nearest_examples)
        results = [
            search(term_ids[a:b].tobytes(), weights[a:b].tobytes())
            for a, b in pairwise(offsets.tolist())
        ]
        rows, cosines, vote_counts = map(np.concatenate, zip(*results, strict=True))
        starts = sizes_to_offsets(
            [len(neighbour_rows) for neighbour_rows, _, _ in results]
        )
        doc_indices = offsets_to_parent_indices(starts)
        vote_weights = vote_counts * cosines**VOTE_POWER
        toxic_votes, total_votes = (
            np.bincount(doc_indices, w, len(texts))
            for w in (vote_weights * self.toxic[rows], vote_weights)
        )

        fields = [self.doc_ids[rows], cosines, self.toxic[rows]]
        neighbours = list_array(
            starts,
            pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"]),
        )
        in_vocab = term_ids < len(self.vocabulary.terms)
        matched_terms = list_array(
            sizes_to_offsets(in_vocab)[offsets],
            self.vocabulary.terms.take(term_ids[in_vocab]),
        )
        return [toxic_votes / (total_votes + DOUBT), neighbours, matched_terms]

    def _nearest_examples(
        self, term_ids: bytes, weights: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index rows of the k nearest examples, their cosines, and how many of the k each row represents."""
        rows, cosines = self.index.nearest(
            np.frombuffer(term_ids, np.int64), np.frombuffer(weights), self.neighbours
        )
        vote_counts = np.diff(
            np.minimum(sizes_to_offsets(self.examples[rows]), self.neighbours)
        )
        return (
            rows[vote_counts > 0],
            cosines[vote_counts > 0],
            vote_counts[vote_counts > 0],
        )

    def scores(self, texts: pa.Array) -> list:
        """Return the output of ``votes`` with each vote calibrated to a probability."""
        votes, *evidence = self.votes(texts)
        return [_sigmoid(self.curve[0] * votes + self.curve[1]), *evidence]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 50_000,
    max_terms: int = 10_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) for a subset of ``documents`` (``doc_id``, ``text``).

    Model size is bounded: at most ``max_examples`` labelled documents are sampled by id, fewer if
    their vectors would exceed ``max_postings`` entries, and at most ``max_terms`` terms are kept.
    Document frequencies are computed over all documents. Null labels and labels with no matching
    document are ignored; conflicting labels for an id resolve to toxic. Examples are deduplicated by text.
    """
    texts = documents.select("doc_id", "text")
    with workspace(documents.sparkSession, "toxicity") as materialize:
        unique_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
            .dropna()
        )
        valid_labels = materialize(
            unique_labels.join(texts.select("doc_id").distinct(), "doc_id")
        )
        # Downsample first, so the single task that applies the limit sees at most about 2 * max_examples rows.
        downsampled = valid_labels.filter(
            drawn(2 * max_examples / max(valid_labels.count(), 1), "doc_id")
        )
        sampled_labels = materialize(
            downsampled.orderBy(F.hash("doc_id"), "doc_id").limit(max_examples)
        )
        labelled = join_lookup(
            texts, sampled_labels, "doc_id", [F.spark_partition_id()]
        )
        examples = materialize(
            labelled.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
            )
        )

        is_holdout = drawn(CALIBRATION_SHARE, F.lit("calibration"), "doc_id")
        top_terms = collect_top_rows(
            materialize(_select_toxic_terms(examples.filter(~is_holdout))),
            F.col("evidence"),
            max_terms,
        )
        vocabulary = _build_idf_vocabulary(
            pa.array([row.term for row in top_terms], pa.large_string()), texts
        )
        vectors = materialize(
            _vectorize_examples(examples, vocabulary).withColumn(
                "calibrates", is_holdout
            )
        )
        (num_postings,) = vectors.agg(F.sum(F.size("terms"))).first()
        sample_fraction = max_postings / max(num_postings or 0, 1)
        table = vectors.filter(
            (F.size("terms") > 0) & drawn(sample_fraction, F.lit("postings"), "doc_id")
        ).toArrow()

        base_model = _build_model(
            vocabulary, table.filter(pc.invert(table["calibrates"])), neighbours
        )
        vote = map_text_batches(
            "text", lambda batch: base_model.votes(batch)[:1], "vote double"
        )["vote"]
        holdout_votes = (
            examples.filter(is_holdout)
            .select(vote.alias("vote"), "toxic")
            .toArrow()
            .sort_by("vote")
        )
    curve = _fit_platt_scaling(
        holdout_votes["vote"].to_numpy(), holdout_votes["toxic"].to_numpy()
    )
    return replace(_build_model(vocabulary, table, neighbours), curve=curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), and the ``neighbours`` and matched ``terms`` that explain it.

    The score depends only on the text, which is not truncated. A text without words (such as null) has
    no neighbours and gets the minimum score, as does every text if training saw no toxic examples.
    Similarity ties are broken by lowest id. No shuffle is required. Duplicate rows are preserved;
    other columns are ignored.
    """
    return documents.select("doc_id", _predict_toxicity(model).alias("scored")).select(
        "doc_id", "scored.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return map_text_batches("text", model.scores, _SCORE_SCHEMA)


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each occurrence's document index and term id (all words, then all stems), and the term dictionary."""
    words = Words.of_any_script(texts)
    encoded = words.strings().dictionary_encode()
    stems = pc.utf8_replace_slice(
        encoded.dictionary, STEM_LETTERS, 1 << 40, STEM_MARK
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    stem_ids = (stems.indices.to_numpy() + len(encoded.dictionary))[word_ids]
    terms = pa.concat_arrays([encoded.dictionary, stems.dictionary])
    return (
        np.tile(offsets_to_parent_indices(words.offsets), 2),
        np.concatenate([word_ids, stem_ids]),
        terms,
    )


def _select_toxic_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` associated with toxic examples, with its likelihood-ratio statistic as ``evidence``."""

    def count_by_class(texts: pa.Array, toxic: pa.Array) -> list:
        doc_indices, term_ids, terms = _extract_term_occurrences(texts)
        doc_term_keys = distinct(doc_indices << 32 | term_ids)
        term_class_keys = (
            2 * (doc_term_keys & 0xFFFFFFFF)
            + toxic.to_numpy(zero_copy_only=False)[doc_term_keys >> 32]
        )
        return [
            terms,
            *np.bincount(term_class_keys, minlength=2 * len(terms)).reshape(-1, 2).T,
        ]

    class_counts = dict(examples.groupBy("toxic").count().collect())
    num_clean, num_toxic = (
        max(class_counts.get(label, 0), 1) for label in (False, True)
    )
    batch_counts = aggregate_text_batches(
        examples.select("text", "toxic"),
        count_by_class,
        "term string, clean int, toxic int",
    )
    totals = batch_counts.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            F.coalesce(count * F.log(count / trials), F.lit(0.0))
            for count in (successes, trials - successes)
        )

    unpooled_log_likelihood = log_likelihood(clean, num_clean) + log_likelihood(
        toxic, num_toxic
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(clean + toxic, num_clean + num_toxic)
    )
    selected = totals.filter(
        (toxic / num_toxic >= MIN_LIFT * clean / num_clean)
        & (g_statistic >= MIN_EVIDENCE)
    )
    return selected.select("term", g_statistic.alias("evidence"))


def _build_idf_vocabulary(terms: pa.Array, texts: DataFrame) -> Vocabulary:
    """Build a vocabulary of ``terms`` with smoothed inverse document frequencies over all texts."""
    unweighted = Vocabulary(terms, np.ones(len(terms)))

    def count_documents(batch: pa.Array) -> list:
        counts = np.bincount(unweighted.vectors(batch)[1], minlength=len(terms) + 1)
        counts[-1] = len(batch)
        return [np.flatnonzero(counts), counts[counts > 0]]

    # One entry per term, plus a final entry for the total document count.
    doc_freqs = np.zeros(len(terms) + 1)
    batch_counts = aggregate_text_batches(
        texts.select("text"), count_documents, "term int, seen long"
    )
    for term_id, total in batch_counts.groupBy("term").sum("seen").collect():
        doc_freqs[term_id] = total
    return Vocabulary(terms, 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])))


def _vectorize_examples(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def vectorize(texts: pa.Array) -> list[pa.Array]:
        offsets, term_ids, weights = vocabulary.vectors(texts)
        return [list_array(offsets, term_ids), list_array(offsets, weights)]

    vector = map_text_batches(
        "text", vectorize, "terms array<int>, weights array<double>"
    )
    return examples.select("doc_id", "toxic", vector.alias("vector")).select(
        "doc_id", "toxic", "vector.*"
    )


def _build_model(
    vocabulary: Vocabulary, examples: pa.Table, neighbours: int
) -> ToxicityModel:
    """Deduplicate and index the example vectors."""
    examples = examples.sort_by("doc_id")
    offsets = sizes_to_offsets(pc.list_value_length(examples["terms"]).to_numpy())
    term_ids, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "weights")
    )
    first_row_by_key: dict[bytes, int] = {}
    keys = (
        term_ids[start:end].tobytes() + weights[start:end].round(12).tobytes()
        for start, end in pairwise(offsets)
    )
    first_rows = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)],
        np.int64,
    )
    rows, group_ids, counts = np.unique(
        first_rows, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)[rows]
    postings = ranges(offsets[rows], sizes)
    index = BlockMaxIndex(
        sizes_to_offsets(sizes),
        term_ids[postings],
        weights[postings],
        len(vocabulary.terms) + 1,
    )
    toxic_fractions = np.bincount(group_ids, examples["toxic"].to_numpy()) / counts
    return ToxicityModel(
        vocabulary,
        index,
        examples["doc_id"].to_numpy()[rows],
        counts,
        toxic_fractions,
        neighbours,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps, regularized towards the prior. The slope is clipped to be positive."""
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array(PRIOR_CURVE)
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + PRIOR_STRENGTH * np.eye(2),
            gradient,
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return max(float(coefficients[0]), 1e-3), float(coefficients[1])
