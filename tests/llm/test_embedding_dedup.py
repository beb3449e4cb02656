import numpy as np
import pytest

from fxtally.llm.embedding_dedup import IndexSettings, find_similar_vectors
from fxtally.llm.multi_index import MultiIndex, normalise_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import row_multiset, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(
    seed: int, centres: int, count: int, width: int, noise: float
) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centroids = normalise_rows(rng.standard_normal((centres, width)))[
        rng.integers(centres, size=count)
    ]
    vectors = (
        centroids + noise * normalise_rows(rng.standard_normal(centroids.shape))
    ) * rng.uniform(0.1, 9, (count, 1))
    return list(
        zip(
            range(count),
            vectors.astype(np.float32).tolist(),
            rng.integers(2, size=count).tolist(),
        )
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in degrees
    ]


def test_meets_target_recall_with_few_probes_and_no_false_positives(spark):
    rows = clustered(1, centres=900, count=3000, width=32, noise=0.14)
    expected = {row[0]: row[1] for row in brute_force_dedup(rows)}
    result = find_similar_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), settings=IndexSettings(cell_rows=8)
    )
    actual = {row.vec_id: row.n_links for row in result.rows.collect()}
    assert all(actual[vec_id] <= degree for vec_id, degree in expected.items())
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) > 1000
    assert result.recall >= 0.99
    assert result.probes < result.cells / 8


def test_matches_brute_force_on_dense_cells_at_full_recall(spark, either_plan):
    rows = clustered(2, centres=3, count=500, width=9, noise=0.16)
    rows += [(1000 + i, *rows[0][1:]) for i in range(300)]
    settings = IndexSettings(target_recall=1, tile_rows=40)
    result = find_similar_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), settings=settings
    )
    assert row_multiset(result.rows) == row_multiset(brute_force_dedup(rows))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 1.0], 1), (24, [-1.0, -1.0], 1), (25, [5.0], 1)]
    duplicates = [
        (30, [1.0, 1.0], 1),
        (31, [3e38, 3e38], 1),
        (32, [1e-44, 1e-44], 1),
        (32, [1e-44, 1e-44], 1),
    ]
    result = find_similar_vectors(
        with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows + duplicates))
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert row_multiset(result.rows) == row_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    result = find_similar_vectors(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert row_multiset(result.rows) == row_multiset([(1, 0, 1, True)] * len(rows))


def test_multi_index_visits_cells_in_ascending_distance_order():
    rng = np.random.default_rng(3)
    points = normalise_rows(rng.standard_normal((300, 7)))
    index = MultiIndex.fit(points, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.argsort(
        ((points[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    assert (index.nearest_cells(points, 36) == cells_by_distance).all()
    assert (index.nearest_cells(points, 4) == cells_by_distance[:, :4]).all()
    assert index.cells_until(points[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )
