import math

import numpy as np
import pytest

from evenhand.llm import embeddings, queries
from evenhand.llm.embeddings import find_near_duplicate_vectors
from evenhand.llm.subspaces import Subspaces
from tests.llm.corpus import (
    documents,
    reference_components,
    sorted_row_reprs,
    min_non_null_id,
    read_table_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_groups(rows, threshold: float) -> list[tuple]:
    """Return (id, degree, component id, kept) per row, using all-pairs cosine similarity."""
    by_dimension = {}
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf:
            by_dimension.setdefault(len(vector), {})[i] = np.array(vector) / math.hypot(
                *vector
            )
    for unit_vectors in by_dimension.values():
        matrix = np.array(list(unit_vectors.values()))
        adjacency[np.ix_(list(unit_vectors), list(unit_vectors))] = (
            matrix @ matrix.T >= threshold
        )
    np.fill_diagonal(adjacency, False)
    components = reference_components(len(rows), np.argwhere(adjacency))
    component_ids = [
        min_non_null_id(rows[i][0] for i in component) for component in components
    ]
    results = zip(rows, adjacency.sum(axis=1).tolist(), component_ids)
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for (vec_id, _), degree, component_id in results
    ]


def test_query_matches_all_pairs_comparison(spark, medium_tables):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_tables, "embeddings")
    ]
    actual = queries.near_duplicate_embeddings(spark, medium_tables).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_groups(rows, 0.9))


@pytest.mark.parametrize(
    "sizes", [{}, {"cell_rows": 40}, {"cell_rows": 40, "sample_values": 200}]
)
def test_handles_clusters_near_threshold_and_edge_case_vectors(spark, sizes):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 30))
    diffuse_clusters = centroids[rng.integers(60, size=500)] + 0.33 * rng.normal(
        size=(500, 30)
    )
    dense_cluster = centroids[0] + 0.01 * rng.normal(size=(250, 30))
    vectors = [
        *diffuse_clusters.tolist(),
        *dense_cluster.tolist(),
        *[centroids[1].tolist()] * 100,
    ]
    vectors += [(centroids[2] * scale).tolist() for scale in (1e-200, 1.0, 1e200, -1.0)]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0],
        [3.0],
    ]
    rows = [
        ((101 * i) % 1009, vector) for i, vector in enumerate(vectors + edge_cases * 2)
    ]
    rows += [rows[0], (None, vectors[1]), (None, [2.0, -1.0]), (None, None)]
    actual = find_near_duplicate_vectors(
        documents(spark, rows, VECTORS_SCHEMA), **sizes
    ).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_groups(rows, 0.9))


def test_cosine_threshold_is_inclusive(spark, either_size):
    rows = [(1, [3.0, 1.0, 0.0]), (2, [3.0, 0.0, 1.0]), (3, [3.0, 0.0, -1.0000001])]
    actual = find_near_duplicate_vectors(
        documents(spark, rows, VECTORS_SCHEMA)
    ).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    actual = find_near_duplicate_vectors(
        documents(spark, rows, VECTORS_SCHEMA)
    ).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_groups(rows, 0.9))


@pytest.mark.parametrize("n_dims", [1, 7, 64, 100])
def test_rotation_preserves_cosine_similarity(n_dims):
    vectors = np.random.default_rng(0).normal(size=(20, n_dims))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = np.hstack(Subspaces(0.9, 8).blocks(vectors))
    assert rotated @ rotated.T == pytest.approx(
        unit_vectors @ unit_vectors.T, abs=1e-12
    )


def test_higher_dimensions_shrink_tiles_without_changing_matches(spark, monkeypatch):
    base_vectors = np.random.default_rng(0).normal(size=(60, 32))
    rows = enumerate(np.vstack([base_vectors, 3 * base_vectors]).tolist())
    vectors = documents(spark, rows, "vec_id bigint, embedding array<double>")
    tile_dfs, original_tiles = [], embeddings._tiles
    monkeypatch.setattr(embeddings, "_CELL_VALUES", 8 * 32)
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    actual = find_near_duplicate_vectors(vectors).collect()
    assert sorted(actual) == [(i, 1, i % 60, i < 60) for i in range(120)]
    tile_sizes = (
        tile_dfs[0].groupBy("block", "cell", "resident_part", "probe_part").count()
    )
    assert max(row["count"] for row in tile_sizes.collect()) < 60
