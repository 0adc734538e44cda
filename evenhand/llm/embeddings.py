"""Near-duplicate embedding detection using an exact subspace pigeonhole join.

Identical vectors are deduplicated first. The rest are rotated and split into low-dimensional
blocks, and each block is range-joined within its share of the distance budget, partitioned by k-d
tree cell. Candidates are verified by exact cosine similarity, and a pair is counted only in the
first block where it is a candidate. Tasks return counts and spanning forests, never the pairs
themselves.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.arrays import concat_ranges, run_offsets
from evenhand.llm.batches import split_batches, value_sizes
from evenhand.llm.columns import literal_col
from evenhand.llm.components import Forest, assign_component_ids
from evenhand.llm.subspaces import Cells, RangePrefilter, Subspaces, squared_norms
from evenhand.operators.lookup import Lookup
from evenhand.runtime import materialize, ship_library

_CELL_VALUES = 2**20
_LEAF_ROWS = 128
_PROBES_PER_BATCH = 1024
_VALUES_PER_BATCH = 2**16


def find_near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    threshold: float = 0.9,
    block_dims: int = 8,
    cell_rows: int = 8192,
    sample_values: int = 2**21,
) -> DataFrame:
    """Link all vector pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: ``key``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest key in its connected component) and ``kept`` (whether that is
    its own key). Vectors that are null, empty or all zero, or contain a null or non-finite value,
    are never linked, nor are vectors of different lengths. Duplicate rows are linked to each other
    and each get an output row. A null key is never the ID of a component that has a non-null key.
    Empty input returns no rows, and other columns are ignored regardless of their names.

    Cells are sized for ``cell_rows`` vectors, or fewer if that would exceed about a million values,
    using a sample of at most ``sample_values`` values. They only affect partitioning: every vector
    is joined, and no link is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        literal_col(key).alias("id"),
        _valid_vector_or_null(literal_col(embedding)).alias("vector"),
    )
    nodes = materialize(
        rows.filter(F.isnotnull("vector"))
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    subspaces = Subspaces(threshold, block_dims)
    n_nodes, max_dims = nodes.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    cell_rows = min(cell_rows, max(_CELL_VALUES // max_dims, 1))
    cells = _plan_cells(
        nodes, n_nodes, subspaces, cell_rows, max(sample_values // max_dims, 1)
    )
    edges = materialize(
        _tiles(nodes.drop("first_id"), subspaces, cells, cell_rows)
        .groupBy("n_dims", "block", "cell", "resident_part", "probe_part")
        .applyInArrow(
            lambda tile: _Tile(tile, subspaces).links(),
            "node bigint, other bigint, n_near bigint",
        )
    )
    linked_vectors = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("n_near").alias("n_near")), "node", "left"
        )
        .withColumn("n_links", F.coalesce("n_near", F.lit(0)) + F.col("n_rows") - 1)
        .filter("n_links > 0")
        .join(assign_component_ids(nodes, edges), "node", "left")
        .select(
            "vector",
            "n_links",
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return (
        Lookup.of(linked_vectors)
        .join(rows, ["vector"], "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)),
            component,
            component.eqNullSafe(F.col("id")),
        )
        .toDF(key, "n_links", "component_id", "kept")
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _iter_scaled_matrices(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) per vector length, scaled by powers of two to avoid overflow."""
    lengths = value_sizes(vectors)
    for n_dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == n_dims)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(float).reshape(-1, n_dims)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, matrix * 2.0 ** -np.clip(exponents, -1000, 1000)


def _split_depth(n_rows: float, max_leaf_rows: float) -> int:
    return max(ceil(log2(n_rows / max_leaf_rows)), 0)


def _plan_cells(
    nodes: DataFrame,
    n_nodes: int,
    subspaces: Subspaces,
    cell_rows: int,
    sample_size: int,
) -> Broadcast:
    """Fit and broadcast cells per (vector length, block). Unsampled lengths use a single cell."""
    bucket = F.pmod(F.xxhash64("vector"), max(n_nodes, 1))
    sample = (
        nodes.filter(bucket < sample_size).select("vector").limit(sample_size).toArrow()
    )
    cells = {}
    for rows, matrix in _iter_scaled_matrices(sample["vector"].combine_chunks()):
        depth = _split_depth(len(rows), max(cell_rows * len(sample) / n_nodes, 8))
        for block, points in enumerate(subspaces.blocks(matrix)):
            cells[matrix.shape[1], block] = Cells.fit(points, depth)
    return nodes.sparkSession.sparkContext.broadcast(cells)


def _tiles(
    nodes: DataFrame, subspaces: Subspaces, cells: Broadcast, cell_rows: int
) -> DataFrame:
    """Assign vectors to tiles, each pairing one resident and one probe partition of a cell.

    Residents are the vectors inside the cell; probes are the residents plus vectors replicated
    from nearby cells. Both sides are counted and hash-partitioned, so tile size stays bounded
    under skew, even if a third of all vectors fall into one cell.
    """
    cell_keys = ["n_dims", "block", "cell"]
    schema = f"{nodes.schema.toDDL()}, n_dims bigint, block bigint, cell bigint, at_home boolean"
    assignments = nodes.mapInArrow(
        partial(_assign_to_cells, subspaces=subspaces, cells=cells), schema
    )
    partition_counts = assignments.groupBy(*cell_keys).agg(
        F.ceil(F.count_if("at_home") / (2 * cell_rows)).alias("n_resident_parts"),
        F.ceil(F.count("*") / (4 * cell_rows)).alias("n_probe_parts"),
    )
    resident_salt = F.pmod(F.xxhash64("node"), "n_resident_parts")
    probe_salt = F.pmod(F.hash("node"), "n_probe_parts")
    is_resident = F.col("at_home") & (F.col("resident_part") == resident_salt)
    all_probe_parts = F.expr("sequence(0, n_probe_parts - 1)")
    probe_parts = F.when(is_resident, all_probe_parts).otherwise(F.array(probe_salt))
    return (
        Lookup.of(partition_counts.filter("n_resident_parts > 0"))
        .join(assignments, cell_keys)
        .withColumn(
            "resident_part", F.explode(F.expr("sequence(0, n_resident_parts - 1)"))
        )
        .withColumn("probe_part", F.explode(probe_parts))
        .withColumns(
            {"resides": is_resident, "probes": F.col("probe_part") == probe_salt}
        )
        .drop("n_resident_parts", "n_probe_parts")
    )


def _assign_to_cells(
    batches: Iterator[pa.RecordBatch], subspaces: Subspaces, cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "vector", _VALUES_PER_BATCH):
        for rows, matrix in _iter_scaled_matrices(batch["vector"]):
            n_dims = matrix.shape[1]
            for block, points in enumerate(subspaces.blocks(matrix)):
                tree = cells.value.get((n_dims, block)) or Cells.fit(points, 0)
                indices, cell_ids, in_cell = tree.visits(
                    points, subspaces.budget(points, n_dims)
                )
                new_cols = [
                    np.full(len(cell_ids), n_dims),
                    np.full(len(cell_ids), block),
                    cell_ids,
                    in_cell,
                ]
                names = [*batch.schema.names, "n_dims", "block", "cell", "at_home"]
                yield pa.record_batch(
                    [*batch.take(rows[indices]).columns, *new_cols], names
                )


class _Tile:
    """Range join for one tile: compares small resident leaves to probes near their bounding box."""

    def __init__(self, rows: pa.Table, subspaces: Subspaces) -> None:
        self._rows, self._subspaces = rows, subspaces
        self._nodes = rows["node"].to_numpy()
        self._at_home = rows["at_home"].to_numpy()
        [(_, self._vectors)] = _iter_scaled_matrices(rows["vector"].combine_chunks())
        self._squares = squared_norms(self._vectors)
        self._blocks = subspaces.blocks(self._vectors)[: rows["block"][0].as_py() + 1]

    def links(self) -> pa.Table:
        """Return each linked node with its component root and linked-row count in this tile."""
        size = len(self._nodes)
        weights = self._rows["n_rows"].to_numpy()
        forest = Forest(size)
        n_near = np.zeros(size, np.int64)
        for residents, probes in self._neighbourhoods():
            left, right = self._verified(residents, probes)
            forest.link(left, right)
            np.add.at(n_near, left, weights[right])
            np.add.at(n_near, right, weights[left])
        columns = {
            "node": self._nodes,
            "other": self._nodes[forest.roots],
            "n_near": n_near,
        }
        return pa.table(columns).filter(n_near > 0)

    def _neighbourhoods(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        residents = np.flatnonzero(self._rows["resides"].to_numpy())
        probes = np.flatnonzero(self._rows["probes"].to_numpy())
        if not len(residents):
            return
        points = self._blocks[-1]
        resident_points = points[residents]
        prefilter = RangePrefilter(points[probes], self._budget(points))
        leaf_ids = Cells.fit(
            resident_points, _split_depth(len(residents), _LEAF_ROWS)
        ).homes(resident_points)
        order = np.argsort(leaf_ids)
        # A median split cannot separate identical points, so also split leaves by size.
        positions_in_leaf = concat_ranges(0, np.diff(run_offsets(leaf_ids[order])))
        starts = np.flatnonzero(positions_in_leaf % _LEAF_ROWS == 0)
        for leaf in np.split(residents[order], starts[1:]):
            candidates = probes[prefilter.near(points[leaf])]
            for start in range(0, len(candidates), _PROBES_PER_BATCH):
                yield leaf, candidates[start : start + _PROBES_PER_BATCH]

    def _verified(
        self, residents: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs that meet the threshold, excluding earlier blocks' candidates."""
        pairs = self._within(self._blocks[-1], residents, probes)
        dot_products = (self._vectors[probes] @ self._vectors[residents].T)[pairs]
        norm_products = np.sqrt(
            np.outer(self._squares[probes], self._squares[residents])[pairs]
        )
        np.place(
            pairs,
            pairs.copy(),
            dot_products / norm_products >= self._subspaces.threshold,
        )
        probes, pairs = _drop_unpaired_probes(probes, pairs)
        # Two residents of a cell probe each other, so keep one direction to avoid double counting.
        pairs &= ~self._at_home[probes, None] | (
            self._nodes[probes, None] < self._nodes[residents]
        )
        for earlier_block in self._blocks[:-1]:
            probes, pairs = _drop_unpaired_probes(probes, pairs)
            if len(probes):
                pairs &= ~self._within(earlier_block, residents, probes)
        right, left = np.nonzero(pairs)
        return residents[left], probes[right]

    def _within(
        self, points: np.ndarray, residents: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Return a (probe, resident) mask of the pairs within this block's distance budget."""
        left, right = points[probes], points[residents]
        scores = left @ (2 * right.T) - squared_norms(right)
        return scores >= squared_norms(left)[:, None] - self._budget(points)

    def _budget(self, points: np.ndarray) -> float:
        return self._subspaces.budget(points, self._vectors.shape[1])


def _drop_unpaired_probes(
    probes: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop probes with no remaining pairs, along with their rows in the pair mask."""
    has_pair = pairs.any(axis=1)
    return probes[has_pair], pairs[has_pair]
