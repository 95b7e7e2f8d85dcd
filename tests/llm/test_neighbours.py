"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
from pyspark.sql.functions import col, lit

from chalkline.llm.multiprobe import HashTables, generate_perturbation_sets
from chalkline.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from chalkline.llm.queries import embedding_neighbours
from tests.llm.corpus import read_column_by_id, frame, with_conflicting_columns
from tests.results import values

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list], query_ids, k: int = 10) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((matrix - matrix[ids.index(query_id)]) ** 2).sum(axis=1)
        ).tolist()
        nearest = sorted(
            (distance, vec_id)
            for distance, vec_id in zip(distances, ids, strict=True)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, round(distance, 8))
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return rows


def share_found(actual: list[tuple], expected: list[tuple]) -> float:
    unranked = [
        {(query_id, vec_id, distance) for query_id, _, vec_id, distance in rows}
        for rows in (actual, expected)
    ]
    return len(unranked[0] & unranked[1]) / len(expected)


def test_recall_on_sample_embeddings(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = read_column_by_id(input_dir, "embeddings", "embedding")
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = values(embedding_neighbours(spark, input_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert share_found(actual, expected) >= 0.9


def test_handles_clustered_and_skewed_vectors_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    centres = np.repeat(50 * rng.normal(size=(30, 8)), 20, axis=0)
    matrix = (centres + rng.normal(size=(600, 8))).astype("f4")
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    is_query = col("vec_id") % 20 == 0
    df = with_conflicting_columns(
        frame(spark, vectors.items(), EMBEDDING_SCHEMA), "id", "vector", "rank"
    )
    exact_df = find_exact_neighbours(df, is_query, tile_values=200).cache()
    assert values(exact_df) == brute_force_knn(vectors, range(0, 600, 20))
    approx_df = find_nearest_neighbours(df, is_query, tile_values=1000)
    assert (
        compute_recall(approx_df, exact_df)
        == share_found(values(approx_df), values(exact_df))
        >= 0.9
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], 3: [4096.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = frame(
        spark,
        [*valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0]), (1, [5.0, 5.0])],
        EMBEDDING_SCHEMA,
    )
    assert values(find_nearest_neighbours(df, lit(True))) == brute_force_knn(
        valid, valid
    )
    assert find_nearest_neighbours(df.limit(0), lit(True)).isEmpty()


def test_probes_query_bucket_first_then_by_boundary_distance():
    assert len(np.unique(generate_perturbation_sets(3, 1000), axis=0)) == 3**3
    tables = HashTables(
        np.eye(2)[:, None],
        np.zeros((1, 2)),
        np.array([[1, 100]]),
        generate_perturbation_sets(2, 9),
        1.0,
        5,
    )
    assert tables.probe_order(np.array([[5.1, 3.7]])).tolist() == [
        [305, 304, 405, 404, 205]
    ]
