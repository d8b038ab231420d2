"""Tests for toxicity scoring and filtering. All insults are made-up words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epipanel.llm import block_max
from epipanel.llm.toxicity import (
    OTHER_WORDS_WEIGHT,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import collect_by_id, documents, make_dataframe, random_text
from tests.support import tuples

INSULTS = ["zwurx", "yrtsq", "vuxxy", "qwyzzy", "qwyzzer"]


def dense_to_csr(dense):
    rows, terms = np.nonzero(dense)
    return np.searchsorted(rows, np.arange(len(dense) + 1)), terms, dense[rows, terms]


def test_block_max_index_is_exact_and_skips_most_postings(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (8_000, 60)) * (rng.random((8_000, 60)) < 0.02) * 1.0
    dense[:, 0] = 0.5
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = block_max.BlockMaxIndex(*dense_to_csr(dense), 60)
    reads = []
    ranges = block_max.ranges
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, sizes: reads.append(sizes.sum()) or ranges(starts, sizes),
    )
    for query in dense[:200]:
        rows, similarities = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        expected = (dense @ query).round(block_max.DECIMALS)
        assert rows.tolist() == np.argsort(-expected, kind="stable")[:7].tolist()
        assert np.allclose(similarities, expected[rows])
    assert sum(reads) < 200 * len(dense) / 2


def make_labeled_text(rng, is_toxic):
    words = random_text(rng, rng.randint(30, 90), "abcd").split() + rng.choices(
        INSULTS, k=3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return make_dataframe(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        *(make_labeled_text(rng, doc_id % 5 == 0) for doc_id in range(400)),
        None,
        "",
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    valid_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (400, 0), (401, 0), (9_999, 1)]
    return fit_toxicity(
        documents(spark, texts), labels(spark, valid_labels + edge_case_labels)
    )


def test_classifies_unlabelled_documents_with_high_confidence(spark, texts, model):
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert all(
        scored[n].score > 0.8 if n % 5 == 0 else scored[n].score < 0.1
        for n in range(300, 400)
    )
    assert {*INSULTS, "qwyz-"} <= set(model.vocabulary.terms.to_pylist())


def test_neighbours_are_nearest_examples_by_tf_idf_cosine_similarity(
    spark, texts, model
):
    vocabulary = set(model.vocabulary.terms.to_pylist())

    def count_terms(text):
        words = re.findall(r"\w+", text or "")
        word_counts = Counter(word if word in vocabulary else None for word in words)
        return word_counts + Counter(
            stem for word in words if (stem := word[:4] + "-") in vocabulary
        )

    doc_freq = Counter(term for text in texts for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + count))
        for term, count in doc_freq.items()
    }

    def cosine(*pair):
        weights = idf | {None: OTHER_WORDS_WEIGHT}
        a, b = (
            {
                term: math.sqrt(count) * weights[term]
                for term, count in count_terms(text).items()
            }
            for text in pair
        )
        return (
            sum(a[term] * b.get(term, 0) for term in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    (result,) = score_toxicity(documents(spark, [texts[305]]), model).collect()
    nearest = sorted((cosine(texts[305], text) for text in texts[:300]), reverse=True)[
        :10
    ]
    assert [hit.similarity for hit in result.neighbours] == pytest.approx(
        sorted(set(np.round(nearest, 9)))[::-1]
    )
    assert all(
        hit.similarity == pytest.approx(cosine(texts[305], texts[hit.doc_id]))
        for hit in result.neighbours
    )
    assert set(result.terms) == set(count_terms(texts[305])) - {None}


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insults(spark, model):
    long_text = random_text(random.Random(1), 30_000, "abcd")
    df = documents(
        spark,
        [None, "", long_text, long_text, long_text + " “ZWURX”, yrtsq!" * 600],
        [None, 1, 2, 2, 3],
    )
    assert tuples(drop_toxic(df, model)) == tuples(df)[:4]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_respects_max_examples_and_drops_nothing_without_labels(spark, texts):
    df = documents(spark, texts)
    assert (
        fit_toxicity(
            df, labels(spark, [(n, n % 2) for n in range(300)]), max_examples=40
        ).examples.sum()
        == 40
    )
    assert drop_toxic(df, fit_toxicity(df, labels(spark, []))).count() == len(texts)
