"""Approximate nearest neighbours by inner product, over learned partitions.

A classifier assigns each row to its most probable partition. Each query probes its most probable partitions, whose
rows are reranked exactly. The number of probes is calibrated by measuring recall against brute-force search.

Rows and queries have ``vec_id`` and ``embedding`` columns. Those with a null id, or whose vector is null, empty, zero
or has a null or non-finite component, are ignored. Shorter vectors are zero-padded.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillwright.llm.batches import add_columns
from tillwright.llm.router import Router, train_router
from tillwright.llm.vectors import (
    to_matrix,
    lookup_by_index,
    inner_products,
    is_valid_vector,
)
from tillwright.session import checkpointed

_MIN_PARTITIONS = 16
_MIN_SAMPLES_PER_PARTITION = 16
_QUERIES_PER_BATCH = 128
_SCORES_PER_BATCH = 1 << 20
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class NeighbourIndex:
    """All valid rows with their partition (``part``), the router that assigned them, and per-partition row counts."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(
    vectors: DataFrame, *, sample_size: int = 8192, rows_per_part: int = 4096
) -> NeighbourIndex:
    """Train the router on at most ``sample_size`` rows, sampled by id hash, and assign every row to a partition.

    Targets ``rows_per_part`` rows per partition, with at least 16 partitions but no more than ``sample_size / 16``.
    """
    rows = _filter_valid_vectors(vectors)
    n_rows, width = rows.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    n_partitions = min(
        max(_MIN_PARTITIONS, n_rows / rows_per_part),
        max(1, sample_size // _MIN_SAMPLES_PER_PARTITION),
    )
    router = train_router(
        to_matrix(_sample_by_hash(rows, sample_size, "fit")["vector"], width),
        round(math.log2(n_partitions)),
    )

    def assign_partitions(slices: Iterable[pa.Array]) -> Iterator[tuple]:
        return (
            (router.logits(to_matrix(batch, width)).argmax(axis=1),) for batch in slices
        )

    assigned = checkpointed(
        add_columns(
            rows, col("vector"), "part int", assign_partitions, _get_slice_size(router)
        )
    )
    return NeighbourIndex(
        assigned, router, _count_partition_rows(assigned, len(router.bias))
    )


def measure_recall_by_probes(
    index: NeighbourIndex, queries: DataFrame, k: int, *, sample_size: int = 256
) -> np.ndarray:
    """Return recall at ``k`` for 1, 2, ... probes. Recall is 1 if there are no true neighbours.

    Ground truth comes from comparing at most ``sample_size`` queries with every row, without shuffling the index.
    """
    sample, width, n_partitions = (
        _sample_by_hash(_filter_valid_vectors(queries), sample_size, "recall"),
        index.router.width,
        len(index.sizes),
    )
    sample = sample.sort_by("vec_id")

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(sample, pa.table(batch), k, width).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(n_partitions)
    partition_ranks = np.argsort(
        index.router.ranked_parts(to_matrix(sample["vector"], width)), axis=1
    )
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return np.cumsum(
        np.bincount(
            partition_ranks[query_idx, ground_truth["part"].to_numpy()],
            minlength=n_partitions,
        )
    ) / len(ground_truth)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    *,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the ``k`` nearest rows in each query's top ``probes`` partitions.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Further partitions are probed if those hold too few rows.
    Rows with the query's own id are excluded, ties go to the smaller id, and duplicate rows are listed once per query.
    A task holds about ``block_rows`` rows and as many queries at a time, regardless of row or query skew. Returns no
    rows if the index or the queries are empty.
    """
    router, sizes = index.router, index.sizes

    def route(slices: Iterable[pa.Array]) -> Iterator[tuple]:
        for vectors in slices:
            ranked = router.ranked_parts(to_matrix(vectors, router.width))
            row_counts = sizes[ranked]
            is_probed = (
                (np.arange(len(sizes)) < probes)
                | (np.cumsum(row_counts, axis=1) - row_counts <= k)
            ) & (row_counts > 0)
            offsets = np.append(0, np.cumsum(is_probed.sum(axis=1)))
            yield (
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ranked[is_probed].astype(np.int32)
                ),
            )

    def rerank(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        return _exact_knn(
            tile.filter(is_query), tile.filter(~is_query), k, router.width
        )

    routed = add_columns(
        _filter_valid_vectors(queries),
        col("vector"),
        "parts array<int>",
        route,
        _get_slice_size(router),
    )
    query_probes = checkpointed(routed).select(
        "vec_id", "vector", explode("parts").alias("part")
    )
    block_counts = {
        "row_block": -(-sizes // block_rows),
        "query_block": -(
            -_count_partition_rows(query_probes, len(sizes)) // block_rows
        ),
    }
    tiles = _salt_and_replicate(
        query_probes, block_counts, "query_block", "row_block"
    ).withColumn("asks", lit(True))
    tiles = tiles.unionByName(
        _salt_and_replicate(
            index.rows, block_counts, "row_block", "query_block"
        ).withColumn("asks", lit(False))
    )
    return _rank_top_k(
        tiles.groupBy("part", *block_counts).applyInArrow(rerank, _CANDIDATES_SCHEMA), k
    ).drop("part")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    min_recall: float = 0.95,
    **index_options: int,
) -> DataFrame:
    """Index ``vectors`` and ``search`` them with the fewest ``probes`` whose ``measured_recall`` meets ``min_recall``.

    ``index_options`` are passed to ``build_index``; a large table needs a larger sample to get more partitions.
    """
    index = build_index(vectors, **index_options)
    recall = measure_recall_by_probes(index, queries, k)
    probes = min(int(np.searchsorted(recall, min_recall)) + 1, len(recall))
    metric_cols = {
        "probes": lit(probes),
        "measured_recall": lit(float(recall[probes - 1])),
    }
    return search(index, queries, k, probes).withColumns(metric_cols)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return df.where(col("vec_id").isNotNull() & is_valid_vector(col("vector")))


def _sample_by_hash(df: DataFrame, sample_size: int, salt: str) -> pa.Table:
    return df.orderBy(xxhash64("vec_id", lit(salt))).limit(sample_size).toArrow()


def _get_slice_size(router: Router) -> int:
    return router.width * max(1, _SCORES_PER_BATCH // max(router.weights.shape))


def _count_partition_rows(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _salt_and_replicate(
    df: DataFrame, block_counts: dict[str, np.ndarray], salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row into one of its partition's ``salt_col`` blocks and replicate it per ``replica_col`` block."""
    n_salts = lookup_by_index(block_counts[salt_col], "part")
    n_replicas = lookup_by_index(block_counts[replica_col], "part")
    salt = pmod(xxhash64("vec_id"), n_salts).cast("int").alias(salt_col)
    return df.where(n_replicas > 0).select(
        "*", salt, explode(sequence(lit(0), n_replicas - 1)).alias(replica_col)
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank candidates and keep the top ``k`` per query. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "part"
    ).where(col("rank") <= k)


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's exact ``k`` nearest ``rows``: shortlist by matrix product, rescore with fixed-order sums."""
    queries, query_matrix = _drop_excess_duplicates(queries, len(queries), width)
    rows, row_matrix = _drop_excess_duplicates(rows, k + 1, width)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0, initial=0))
    )

    pairs = [np.zeros((2, 0), int)]
    for start in range(0, len(queries) if len(rows) else 0, _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        not_self = query_ids[batch, None] != row_ids
        scores = np.where(not_self, query_matrix[batch] @ row_matrix.T, -np.inf)
        kth = max(0, len(rows) - k)
        threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance[batch]
        query_idx, row_idx = np.nonzero((scores >= threshold[:, None]) & not_self)
        pairs.append(np.stack([query_idx + start, row_idx]))
    query_idx, row_idx = np.concatenate(pairs, axis=1)

    exact_scores = inner_products(query_matrix, query_idx, row_matrix, row_idx)
    order = np.lexsort((row_ids[row_idx], -exact_scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = (
        query_ids[query_idx[top_k]],
        row_ids[row_idx[top_k]],
        exact_scores[top_k],
        rows["part"].take(row_idx[top_k]),
    )
    return pa.table(columns, ["query_id", "vec_id", "score", "part"])


def _drop_excess_duplicates(
    rows: pa.Table, max_ids: int, width: int
) -> tuple[pa.Table, np.ndarray]:
    """Return deduplicated rows and their matrix, keeping the ``max_ids`` smallest ids per distinct vector.

    Larger ids can never win a tie-break, so they are safe to drop.
    """
    matrix = to_matrix(rows["vector"], width)
    ids = rows["vec_id"].to_numpy()
    _, group_ids = np.unique(
        np.ascontiguousarray(matrix).view(f"V{8 * width}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    order = order[
        (np.diff(group_ids[order], prepend=-1) != 0)
        | (np.diff(ids[order], prepend=0) != 0)
    ]
    keep_idx = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_ids
    ]
    return rows.take(keep_idx), matrix[keep_idx]
