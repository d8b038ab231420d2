"""Compare connected components, edit-distance joins and nearest neighbours with brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.operators import fuzzy, neighbours
from epipanel.operators.components import connected_components
from tests.support import tuples


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((9_000, leaf) for leaf in range(1_000, 4_000)),
        *((500 + offset, 500 + (offset + 1) % 5) for offset in [0, 0, 1, 2, 3, 4]),
    ]
    expected = [(node, 0) for node in range(300)] + [
        (node, 500) for node in range(500, 505)
    ]
    expected += [(node, 1_000) for node in [*range(1_000, 4_000), 9_000]]
    assert (
        tuples(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), "a", "b"
            )
        )
        == expected
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def make_text_dataframe(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize(("max_distance", "small_side"), [(2, 0), (2, 16), (1, 2)])
def test_edit_distance_join_matches_brute_force(spark, max_distance, small_side):
    rng = random.Random(max_distance)

    def generate_texts():
        prefixes = ["", "", "united realm of "]
        alphabet = "abé\N{GOTHIC LETTER AHSA}"
        return {
            rng.choice(prefixes) + "".join(rng.choices(alphabet, k=rng.randrange(8)))
            for _ in range(130)
        }

    left, right = generate_texts(), generate_texts()
    all_pairs = ((a, b, edit_distance(a, b)) for a in left for b in right)
    expected = sorted(pair for pair in all_pairs if pair[2] <= max_distance)
    joined_df = fuzzy.edit_distance_join(
        make_text_dataframe(spark, [*left, None]),
        make_text_dataframe(spark, right),
        max_distance,
        small_side,
    )
    assert tuples(joined_df) == expected


def test_find_nearest_texts_returns_only_closest_matches(spark):
    candidates = [f"ward {number:03d}" for number in range(0, 400, 2)]
    queries = [*candidates[:150], "ward 001", "word 0x2", "elsewhere"]
    distances = {a: {b: edit_distance(a, b) for b in candidates} for a in queries}
    expected = [
        (a, b, row[b])
        for a, row in distances.items()
        for b in candidates
        if row[b] == min(*row.values(), 2)
    ]
    assert tuples(
        fuzzy.find_nearest_texts(
            make_text_dataframe(spark, queries),
            make_text_dataframe(spark, candidates),
            2,
        )
    ) == sorted(expected)


def test_prunes_candidate_pairs_despite_long_common_prefix(spark, monkeypatch):
    def make_names(start_id):
        name = F.concat(
            F.lit("the sovereign and perpetual realm of "),
            F.md5(F.col("id").cast("string")).substr(1, 12),
        )
        return spark.range(start_id, start_id + 1_000).select(name.alias("text"))

    candidate_dfs, original_pairs = [], fuzzy._pairs
    monkeypatch.setattr(
        fuzzy,
        "_pairs",
        lambda df: candidate_dfs.append(original_pairs(df)) or candidate_dfs[-1],
    )
    assert fuzzy.edit_distance_join(make_names(0), make_names(990), 2).count() == 10
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 1_000**2 / 4


def approx_and_exact_distances(spark, vectors, **options):
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, at array<double>"
    )
    result_df = neighbours.nearest_neighbours(df, ["id"], "at", 5, **options).select(
        "id", "neighbour.id", "distance"
    )
    query_ids, neighbour_ids, distances = (
        np.array(values) for values in zip(*tuples(result_df), strict=True)
    )
    exact = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    assert np.allclose(distances, exact[query_ids, neighbour_ids], rtol=1e-12, atol=0)
    assert (query_ids != neighbour_ids).all() and len(
        set(zip(query_ids, neighbour_ids, strict=True))
    ) == len(query_ids)
    k = min(5, len(vectors) - 1)
    assert (np.bincount(query_ids) == k).all()
    return np.sort(distances.reshape(-1, k)), np.sort(exact)[:, 1 : k + 1]


def test_nearest_neighbours_has_high_recall_with_deep_tree(spark):
    approx, exact = approx_and_exact_distances(
        spark, np.random.default_rng(0).random((2_000, 4)), cell_size=50
    )
    assert (approx <= exact[:, -1:] + 1e-12).mean() >= 0.9


def test_large_overlap_gives_exact_neighbours_despite_duplicate_points(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 100)
    vectors = np.random.default_rng(1).random((450, 6))
    vectors[::3] = vectors[0]
    approx, exact = approx_and_exact_distances(
        spark, vectors, cell_size=40, overlap=1e9
    )
    assert np.allclose(approx, exact)


def test_nearest_neighbours_handles_equidistant_points(spark):
    approx, exact = approx_and_exact_distances(spark, np.eye(22), cell_size=8)
    assert np.allclose(approx, exact)


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    approx, exact = approx_and_exact_distances(spark, np.array([[0.0], [0.0], [2.0]]))
    assert np.allclose(approx, exact)
