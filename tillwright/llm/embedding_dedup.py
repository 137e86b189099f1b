"""Find near-duplicate embeddings with an exact metric range join (based on Silva and Reed, SIGMOD 2012).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the radius. Each vector's
home cell is that of its nearest pivot. If x is within the radius of some y in the cell of pivot q, the triangle
inequality gives d(x, q) <= d(x, home pivot) + 2 * radius, so x is replicated only to cells that satisfy this bound
and whose boundary hyperplane is also within the radius. Each cell is then joined independently.

How well this prunes depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors are replicated to half of them, making the cost quadratic, as for any exact method.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwright.functions.frames import join_lookup
from tillwright.llm.batches import add_columns
from tillwright.llm.components import union_find, with_component
from tillwright.llm.frames import with_lookup_struct
from tillwright.llm.vectors import (
    to_matrix,
    lookup_by_index,
    l2_normalise,
    inner_products,
    is_valid_vector,
    rescale_rows,
)
from tillwright.session import checkpointed

_MIN_PIVOTS = 8
_MAX_BLOCK_ROWS = 1 << 14
_BLOCK_COMPONENTS = 1 << 22
_DISTANCES_PER_BATCH = 1 << 20
# Well above the rounding error of a distance or cosine, so pruning never drops a true match.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.9,
    block_rows: int | None = None,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest ID in its connected component, and
    ``kept`` is true if the row has that ID. There are at most ``max_pivots`` cells, and a task compares two blocks of
    about ``block_rows`` rows at a time (by default derived from the vector dimension). Neither affects the result.

    Vectors that are null, empty, all zero or contain a null or non-finite value never match. Shorter vectors are
    zero-padded. Duplicate rows are treated like any other identical vectors. A row with a null ID matches as usual
    but never provides the component ID and is never kept. Empty input returns no rows.
    """
    df = vectors_df.select(
        "vec_id",
        when(is_valid_vector(col("embedding")), col("embedding")).alias("vector"),
    )
    valid_df = df.where("vector IS NOT NULL")
    approx_distinct, dim = valid_df.agg(
        approx_count_distinct(xxhash64("vector")), F.max(F.size("vector"))
    ).first()

    result_df = df.where("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    if dim:
        block_rows = block_rows or min(
            _MAX_BLOCK_ROWS, math.ceil(_BLOCK_COMPONENTS / dim)
        )
        n_pivots = min(
            max_pivots, max(_MIN_PIVOTS, math.ceil(approx_distinct / block_rows))
        )
        pivot_sample = (
            valid_df.orderBy(xxhash64("vec_id", "vector")).limit(n_pivots).toArrow()
        )
        cells = _Cells(
            np.unique(l2_normalise(to_matrix(pivot_sample["vector"], dim)), axis=0),
            min_cosine,
        )
        nodes_df = _assign_vectors_to_cells(valid_df, cells)
        block_pairs = _build_block_pairs(
            nodes_df, len(cells.pivots), block_rows
        ).groupBy("cell", "first", "second")
        edges_df = checkpointed(
            block_pairs.applyInArrow(
                lambda pair: cells.join(pair), "a long, b long, degree long"
            )
        )

        degrees_df = checkpointed(
            edges_df.groupBy(col("a").alias("key")).agg(F.sum("degree").alias("degree"))
        )
        components_df = with_lookup_struct(
            with_component(nodes_df, edges_df), col("node"), degrees_df, "linked"
        ).selectExpr("*", "copies - 1 + coalesce(linked.degree, 0) AS n_links")
        result_df = result_df.union(_join_results_to_rows(valid_df, components_df))
    return result_df.selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")


def _assign_vectors_to_cells(df: DataFrame, cells: "_Cells") -> DataFrame:
    """Return one ``node`` per distinct vector, with its minimum ID, row count, home cell and all assigned cells."""
    distinct_df = df.groupBy("vector").agg(
        F.min("vec_id").alias("label"), count("*").alias("copies")
    )
    n_cells, dim = cells.pivots.shape
    slice_size = dim * max(1, _DISTANCES_PER_BATCH // max(n_cells, dim))
    assigned_df = add_columns(
        distinct_df,
        col("vector"),
        "home int, cells array<int>",
        cells.place,
        slice_size,
    )
    return checkpointed(assigned_df.withColumn("node", monotonically_increasing_id()))


def _join_results_to_rows(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Map per-vector results to input rows. Unique vectors already have their row ID, so only duplicates are joined."""
    unique_df = components_df.where("copies = 1").select(
        "label", "n_links", "component"
    )
    duplicates_df = checkpointed(
        components_df.where("copies > 1").select("vector", "n_links", "component")
    )
    hashes_df = duplicates_df.select(xxhash64("vector").alias("key"))
    joined_df = join_lookup(
        with_lookup_struct(df, xxhash64("vector"), hashes_df, "copied", "left_semi"),
        duplicates_df,
        ["vector"],
    )
    return unique_df.union(joined_df.select("vec_id", "n_links", "component"))


def _build_block_pairs(nodes_df: DataFrame, n_cells: int, block_rows: int) -> DataFrame:
    """Hash each cell's home vectors, then its replicas, into blocks, and copy each row to every pair with its block.

    Replicas need not be compared with each other. A home block is self-joined as part of its pair with the next block,
    if there is one. Replica blocks use the capacity left by home vectors, so a block pair fits in a task regardless of
    cell size.
    """
    members_df = nodes_df.select(
        "node", "vector", "copies", "home", explode("cells").alias("cell")
    )
    is_home = col("cell") == col("home")

    sizes = np.zeros((2, n_cells), int)
    for cell, home_flag, size in members_df.groupBy("cell", is_home).count().collect():
        sizes[int(home_flag), cell] = size
    replica_capacity = 2 * block_rows - sizes[1].clip(max=block_rows)
    n_replica_blocks, n_home_blocks = (
        lookup_by_index(-(-size // limit), "cell")
        for size, limit in zip(sizes, (replica_capacity, block_rows))
    )
    node_hash = xxhash64("node")
    blocks_df = members_df.where(n_home_blocks > 0).select(
        "*",
        when(is_home, pmod(node_hash, n_home_blocks))
        .otherwise(n_home_blocks + pmod(node_hash, n_replica_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0), n_home_blocks + when(is_home, n_replica_blocks).otherwise(0) - 1
            )
        ).alias("other"),
    )
    pair_exprs = "least(block, other) AS first", "greatest(block, other) AS second"
    is_required_pair = (col("other") != col("block")) | (
        col("block") == n_home_blocks + n_replica_blocks - 1
    )
    return blocks_df.where(is_required_pair).selectExpr(
        "cell", *pair_exprs, "block", "node", "vector", "copies"
    )


class _Cells:
    def __init__(self, pivots: np.ndarray, min_cosine: float):
        self.pivots = pivots
        self._min_cosine = min_cosine
        self._radius = _cosine_to_euclidean(np.float64(min_cosine)) + _TOLERANCE

    def place(self, slices: Iterable[pa.Array]) -> Iterator[tuple]:
        """Yield each vector's home cell and the list of all cells it is assigned to."""
        cell_ids = np.arange(len(self.pivots))
        for vectors in slices:
            cosine = (
                l2_normalise(to_matrix(vectors, self.pivots.shape[1])) @ self.pivots.T
            )
            distance = _cosine_to_euclidean(cosine)
            home = cosine.argmax(axis=1, keepdims=True)
            in_range = (
                distance <= distance.min(axis=1, keepdims=True) + 2 * self._radius
            )
            inter_pivot_dist = _cosine_to_euclidean(
                self.pivots[home.ravel()] @ self.pivots.T
            )
            in_range &= (
                cosine.max(axis=1, keepdims=True) - cosine
                <= self._radius * inter_pivot_dist + _TOLERANCE
            )
            # Replicate in only one direction between any two cells, alternating by parity to balance the load.
            is_target_cell = (cell_ids == home) | (
                (cell_ids < home) == ((cell_ids + home) % 2 == 0)
            )
            row, cell = np.nonzero(in_range & is_target_cell)
            offsets = np.searchsorted(row, np.arange(len(vectors) + 1))
            yield home.ravel(), pa.ListArray.from_arrays(
                offsets.astype(np.int32), cell.astype(np.int32)
            )

    def join(self, block_pair: pa.Table) -> pa.Table:
        """Return each matched node ``a`` in a block pair, with its ``degree`` and local component root ``b``.

        Matches are aggregated within the task, so a dense cluster produces one row per vector rather than per pair.
        """
        cell, first, second = (
            block_pair[name][0].as_py() for name in ("cell", "first", "second")
        )
        node, copies, block = (
            block_pair[name].to_numpy() for name in ("node", "copies", "block")
        )
        matrix = rescale_rows(to_matrix(block_pair["vector"], self.pivots.shape[1]))
        unit_vectors = l2_normalise(matrix)
        pivot_dist = _cosine_to_euclidean(unit_vectors @ self.pivots[cell])
        order = np.argsort(pivot_dist)
        # Single precision is twice as fast, and its cosine rounding error stays below ``max_error``.
        unit_vectors, max_error = unit_vectors.astype(
            np.float32
        ), _TOLERANCE + unit_vectors.shape[1] * float(np.finfo(np.float32).eps)

        def find_matches(
            left: np.ndarray, right: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            right_dist = pivot_dist[right]
            right_vectors = unit_vectors[right]
            batch_size = _DISTANCES_PER_BATCH // (len(right) + 1) + 1
            for start in range(0, len(left), batch_size):
                batch = left[start : start + batch_size]
                # The pivot distances of two matching vectors differ by at most the radius.
                low, high = np.searchsorted(
                    right_dist,
                    [
                        pivot_dist[batch[0]] - self._radius,
                        pivot_dist[batch[-1]] + self._radius,
                    ],
                )
                low = start if left is right else low
                cosine = unit_vectors[batch] @ right_vectors[low:high].T
                candidates = np.flatnonzero(cosine >= self._min_cosine - max_error)
                i, j = np.divmod(candidates, max(1, high - low))
                a, b = batch[i], right[low + j]
                is_unique_pair = (left is not right) | (i < j)
                is_match = is_unique_pair & _meets_threshold(
                    cosine.flat[candidates], max_error, matrix, a, b, self._min_cosine
                )
                yield a[is_match], b[is_match]

        first_rows = order[block[order] == first]
        second_rows = order[block[order] != first]
        degree = np.zeros(len(node))
        roots = np.arange(len(node))
        for a, b in chain(
            find_matches(first_rows, second_rows),
            find_matches(first_rows, first_rows) if second <= first + 1 else (),
        ):
            degree += np.bincount(a, copies[b], len(node)) + np.bincount(
                b, copies[a], len(node)
            )
            roots = union_find(roots, a, b)
        return pa.table(
            {"a": node, "b": node[roots], "degree": degree.astype(np.int64)}
        ).filter(degree > 0)


def _meets_threshold(
    approx_cosine: np.ndarray,
    max_error: float,
    matrix: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return whether each pair's cosine meets the threshold, recomputing borderline cases in double precision."""
    is_match = approx_cosine >= threshold + max_error
    if len(borderline := np.flatnonzero(~is_match)):
        a, b = a[borderline], b[borderline]
        squared_norm_products = inner_products(matrix, a, matrix, a) * inner_products(
            matrix, b, matrix, b
        )
        is_match[borderline] = (
            inner_products(matrix, a, matrix, b) / np.sqrt(squared_norm_products)
            >= threshold
        )
    return is_match


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosine).clip(0))
