import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    reference_components,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.embedding_dedup import find_near_duplicate_vectors
from tillwright.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    measure_recall_by_probes,
    search,
)
from tillwright.llm.queries import embedding_duplicates, neighbour_search
from tillwright.llm.router import partition_graph, build_knn_graph
from tillwright.llm.vectors import l2_normalise

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_clustered_vectors(
    n_rows: int, n_dims: int, spread: float, n_clusters: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(n_dims)
    centroids = rng.standard_normal((n_clusters, n_dims))
    points = centroids[np.arange(n_rows) % n_clusters] + spread * rng.standard_normal(
        (n_rows, n_dims)
    )
    return (points * rng.uniform(0.8, 1.25, (n_rows, 1))).astype(np.float32)


def brute_force_knn(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = np.cumsum(np.array(list(vectors.values())) * vectors[query_id], axis=1)[
        :, -1
    ]
    candidates = [
        (vec_id, score) for vec_id, score in zip(vectors, scores) if vec_id != query_id
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def results_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    results = {}
    for row in sorted(result_df.collect()):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


@pytest.mark.parametrize(
    ("width", "spread", "min_cosine", "block_rows"),
    [(3, 2.0, 0.995, 30), (8, 1.0, 0.9, 4096), (32, 0.35, 0.9, 25)],
)
def test_range_join_matches_brute_force(spark, width, spread, min_cosine, block_rows):
    points = make_clustered_vectors(700, width, spread)
    points[400:500], points[500:] = points[0], points[1] + 0.01 * points[500:]
    unit_vectors = l2_normalise(points.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    components = reference_components(range(700), zip(*np.nonzero(adjacency)))
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, enumerate(points.tolist() + INVALID_VECTORS * 2))
    )
    actual = find_near_duplicate_vectors(
        vectors_df, min_cosine=min_cosine, block_rows=block_rows
    ).collect()
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in range(700)
    ]
    assert sorted(map(tuple, actual)) == expected + [
        (vec_id, 0, vec_id, True) for vec_id in range(700, 712)
    ]


def test_dedup_handles_threshold_ties_mixed_dimensions_null_ids_and_duplicate_rows(
    spark,
):
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [-1e300]),
        (4, [-1e-300, 0.0]),
        (4, [-1e-300, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, "vec_id long, embedding array<double>", [*rows, (None, [-2.0])])
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 3, True),
        *[(4, 3, 3, False)] * 2,
        (None, 3, 3, False),
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == expected


@pytest.mark.parametrize("width", [64, 1536])
def test_distinguishes_cosines_closer_than_float32_precision(spark, width):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((width, 60)))[0].T
    cosine = 0.9 + np.resize([1e-12, -1e-12], (30, 1))
    points = np.concatenate(
        [basis[:30], cosine * basis[:30] + np.sqrt(1 - cosine**2) * basis[30:]]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, "vec_id long, embedding array<double>", enumerate(points.tolist()))
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [1, 0] * 30


def test_embedding_duplicates_matches_brute_force(spark, medium_chain):
    rows = read_parquet_rows(medium_chain, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    unit_vectors = l2_normalise(np.array([row["embedding"] for row in rows]))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (vec_id, n_links, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1) - 1)
    ]
    assert sorted(
        map(tuple, embedding_duplicates(spark, medium_chain).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("max_pivots", "block_rows"), [(1, 1), (1, 7), (3, 2)])
def test_counts_each_pair_once_regardless_of_cell_partitioning(
    spark, max_pivots, block_rows
):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        enumerate(make_clustered_vectors(30, 8, 0.01, n_clusters=1).tolist()),
    )
    actual = find_near_duplicate_vectors(
        vectors_df, max_pivots=max_pivots, block_rows=block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (vec_id, 29, 0, vec_id == 0) for vec_id in range(30)
    ]


def test_graph_partitions_are_balanced_and_preserve_locality():
    neighbours = build_knn_graph(l2_normalise(make_clustered_vectors(1001, 3, 2.0)))
    partition_ids = partition_graph(neighbours, 3)
    assert np.ptp(np.bincount(partition_ids, minlength=8)) <= 1
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.75


def test_search_meets_recall_target_with_exact_scores(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(sf_dir, "embeddings")
    }
    results = results_by_query(neighbour_search(spark, sf_dir))
    hits = 0
    assert set(results) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query_id, neighbours in results.items():
        ground_truth = brute_force_knn(vectors, query_id, len(vectors))
        assert len(neighbours) == 20 and neighbours == [
            pair for pair in ground_truth if pair in set(neighbours)
        ]
        hits += len(set(neighbours) & set(ground_truth[:20]))
    assert hits / (20 * len(results)) >= 0.9


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, enumerate(make_clustered_vectors(2000, 24, 0.3).tolist())
    )
    assert (
        measure_recall_by_probes(
            build_index(vectors_df, sample_size=512), vectors_df, 10
        )[2]
        >= 0.95
    )


def test_probing_all_partitions_is_exact_with_small_blocks_and_many_duplicates(spark):
    points = make_clustered_vectors(400, 8, 1.0)
    points[::3] = 3 * points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*rows, *rows[:50], (None, [9.0] * 8), *enumerate(INVALID_VECTORS, 1000)],
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("coalesce(vec_id % 4, 0) = 0"),
        5,
        16,
        block_rows=40,
    )
    assert results_by_query(result_df) == {
        query_id: brute_force_knn(dict(rows), query_id, 5)
        for query_id in range(0, 400, 4)
    }


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = list(enumerate(make_clustered_vectors(9, 4, 1.0).tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = search(build_index(vectors_df), vectors_df, 20, probes=1)
    assert results_by_query(result_df) == {
        query_id: brute_force_knn(dict(rows), query_id, 20) for query_id in range(9)
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_fewer_than_two_vectors(spark, rows):
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df, 3).collect() == []
    assert list(map(tuple, find_near_duplicate_vectors(vectors_df).collect())) == [
        (1, 0, 1, True)
    ] * len(rows)
