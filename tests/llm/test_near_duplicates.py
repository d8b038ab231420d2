import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import near_duplicates
from epipanel.llm.minhash import ODD_SKETCH_BITS, SAMPLES, MinHasher
from epipanel.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from epipanel.llm.words import compute_shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import tuples


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_clusters(texts, threshold_percent):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and roots[a] != roots[b]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAbé \n\x0b\x1c\0\xa0", "c" * 9, "d" * 31])).map(
            "".join
        ),
        min_size=2,
    )
)
def test_shingle_hashing_preserves_set_size_and_overlap(texts):
    left, right, *_ = (
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts), 5)
    )
    assert (len(left), len(left & right)) == (
        len(shingles(texts[0])),
        len(shingles(texts[0]) & shingles(texts[1])),
    )


def test_pairs_at_the_threshold_share_a_band_and_have_close_odd_sketches():
    hasher = MinHasher(85, 5)
    rng = random.Random(0)
    distances = []
    for _ in range(500):
        words = random_text(rng, 204).split()
        _, _, buckets, odd_sketches = hasher.sketches(
            pa.array([" ".join(words[:189]), " ".join(words[15:])])
        )
        assert set(buckets[0].as_py()) & set(buckets[1].as_py())
        distances.append(
            np.bitwise_count(
                np.bitwise_xor(*np.array(odd_sketches.to_pylist()).view(np.uint64))
            ).sum()
        )
    estimates = 1 + ODD_SKETCH_BITS * np.log(
        1 - 2 * np.array(distances) / ODD_SKETCH_BITS
    ) / (4 * SAMPLES)
    assert max(distances) < hasher.max_odd_distance < ODD_SKETCH_BITS / 4
    assert estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.03


@pytest.mark.parametrize(
    ("percent", "block_shingles"),
    [(85, 250_000), (80, 8_000)],
    ids=["small", "as if large"],
)
def test_components_match_brute_force(spark, request, percent, block_shingles):
    if block_shingles < BLOCK_SHINGLES:
        request.getfixturevalue("salted_joins")
    rng = random.Random(percent)
    base_text = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    boundary_words = random_text(rng, 104).split()
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(2, 3)) for _ in range(200)]
        + chain
        + [chain[3].upper()] * 100
    )
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(boundary_words[:size]) for size in (104, percent + 4)),
        " ".join(boundary_words[-percent - 3 :]),
    ]
    long_text = random_text(rng, 30_000)
    texts = rng.sample(
        [*texts, long_text, apply_random_edits(rng, long_text, 100)], len(texts) + 2
    )
    result_df = find_near_duplicates(
        documents(spark, texts), percent, block_shingles=block_shingles
    )
    assert tuples(result_df) == brute_force_clusters(texts, percent)


def test_pages_that_only_share_a_template_are_not_compared_with_each_other(
    spark, monkeypatch
):
    rng = random.Random(2)
    compared_nodes = []
    original_fn = near_duplicates._links_in_tiles
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, 15)}" for _ in range(600)]

    def spy(members, *args):
        compared_nodes.extend(
            tuples(members.filter("crowded AND NOT faint").select("node").distinct())
        )
        return original_fn(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy)
    result_df = find_near_duplicates(
        documents(spark, [*texts, texts[7] + " a", texts[9] + " b"]),
        block_shingles=10_000,
    )
    assert tuples(result_df.filter("NOT kept").select("doc_id", "component_id")) == [
        (600, 7),
        (601, 9),
    ]
    assert compared_nodes == [(7,), (9,), (600,), (601,)]


def test_keeps_one_unchanged_document_per_cluster(spark):
    text = random_text(random.Random(1), 200)
    docs_df = documents(
        spark,
        [text, None, None, text, text, text + " more", text],
        [None, 1, 2, 3, 3, 4, 5],
    )
    assert tuples(drop_near_duplicates(docs_df)) == tuples(docs_df)[:5]


def test_id_with_multiple_texts_merges_their_clusters(spark):
    a, b, c, d = (random_text(random.Random(seed), 200) for seed in range(4))
    rows = [
        (1, a),
        (2, b),
        (3, b + " more"),
        (4, c),
        (5, d),
        (6, c),
        (8, a),
        (8, b),
        (9, c),
        (9, None),
        (None, d),
    ]
    result_df = find_near_duplicates(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    expected = [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 4),
        (8, 1),
        (8, 1),
        (9, 4),
        (9, 4),
    ]
    assert tuples(result_df.select("doc_id", "component_id")) == expected


def test_exact_duplicates_are_excluded_from_graph(spark, monkeypatch):
    text = random_text(random.Random(3), 200)
    captured_edges = []
    original_fn = near_duplicates.component_stars

    def spy(edges, *args):
        captured_edges.extend(tuples(edges))
        return original_fn(edges, *args)

    monkeypatch.setattr(near_duplicates, "component_stars", spy)
    result_df = find_near_duplicates(documents(spark, [text, text + " more"] * 500))
    assert tuples(result_df.groupBy("component_id").count()) == [(0, 1_000)]
    assert captured_edges == [(1, 0)]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
