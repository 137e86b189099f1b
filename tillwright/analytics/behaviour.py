"""Models of how cashiers use deletes, refunds, voids and discounts."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row

from tillwright.functions.frames import union_all
from tillwright.functions.sql import array, exprs
from tillwright.schemas import ACTION_CODES
from tillwright.session import checkpointed

SEGMENTS = 4
_RATES = tuple(f"{action}_rate" for action in ACTION_CODES)

Point = Sequence[float]


def cashier_or_till_effects(
    invoices: DataFrame,
    action_log: DataFrame,
    num_iterations: int = 10,
    cells_per_task: int = 1_000_000,
) -> DataFrame:
    """Decompose the delete rate of each cashier-till pair into a cashier factor and a till factor.

    The factors are fitted alternately as observed over expected deletes with add-one smoothing, which shrinks
    low-volume cashiers and tills towards 1. If no store has more than ``cells_per_task`` cashier-till pairs, all
    iterations reuse a single shuffle by store; otherwise every step shuffles by cashier or by till.
    """
    cell_key = ["store", "ws", "emp"]
    counts = _count_actions(invoices, action_log, cell_key).where(
        "ws IS NOT NULL AND num_txn > 0"
    )
    cells = checkpointed(
        counts.selectExpr(*cell_key, "num_txn", "delete_count AS deletes")
    )
    store_stats = cells.groupBy("store").agg(
        *exprs(cells="count(*)", deletes="sum(deletes)", num_txn="sum(num_txn)")
    )
    base_rate, max_cells = store_stats.selectExpr(
        "coalesce(sum(deletes) / sum(num_txn), 0)", "coalesce(max(cells), 0)"
    ).first()

    def build_factor_expr(entity_col: str, other_factor: str) -> str:
        window = f"OVER (PARTITION BY store, {entity_col})"
        return f"(1 + sum(deletes) {window}) / (1 + sum({base_rate!r}D * num_txn * {other_factor}) {window})"

    fitted = cells.repartition("store") if max_cells <= cells_per_task else cells
    fitted = fitted.selectExpr("*", "1D AS cashier_factor", "1D AS till_factor")
    for _ in range(num_iterations):
        fitted = fitted.selectExpr(
            *cells.columns,
            f"{build_factor_expr('emp', 'till_factor')} AS cashier_factor",
        )
        fitted = fitted.selectExpr(
            "*", f"{build_factor_expr('ws', 'cashier_factor')} AS till_factor"
        )
    return fitted.selectExpr(
        "*",
        f"{base_rate!r}D * num_txn * cashier_factor * till_factor AS fitted_deletes",
    )


def cashier_segments(
    invoices: DataFrame,
    action_log: DataFrame,
    min_invoices: int = 20,
    tolerance: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster the chain's cashiers into four segments using k-means on their four action rates.

    Clusters are initialised by splitting on high or low delete and discount rates, and each iteration lowers the cost.
    The fit converges when the relative improvement is at most ``tolerance``. Each iteration is one aggregation that
    collects only the cluster summaries to the driver.
    """
    counts = _count_actions(invoices, action_log, ["store", "emp"]).where(
        f"num_txn >= {max(min_invoices, 1)}"
    )
    rates = {f"{action}_rate": f"{action}_count / num_txn" for action in ACTION_CODES}
    cashiers = checkpointed(counts.select("store", "emp", "num_txn", *exprs(**rates)))
    avg_delete_rate, avg_discount_rate = cashiers.selectExpr(
        "avg(delete_rate)", "avg(discount_rate)"
    ).first()
    if avg_delete_rate is None:
        return cashiers.selectExpr("*", "0 AS segment")

    clusters = _summarise_clusters(
        cashiers,
        f"2 * int(delete_rate > {avg_delete_rate!r}D) + int(discount_rate > {avg_discount_rate!r}D)",
    )
    for iteration in count(1):
        segment_expr = _nearest_centroid(_update_centroids(clusters))
        prev_cost = sum(cluster.cost for cluster in clusters)
        clusters = _summarise_clusters(cashiers, segment_expr)
        no_reseed_needed = len(clusters) == len(_update_centroids(clusters))
        if no_reseed_needed and (
            iteration >= max_iterations
            or sum(cluster.cost for cluster in clusters) >= prev_cost * (1 - tolerance)
        ):
            return cashiers.selectExpr("*", f"{segment_expr} AS segment")


def _count_actions(
    invoices: DataFrame, action_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    events = union_all(
        [
            invoices.selectExpr(*keys, "true AS is_sale"),
            action_log.select(*keys, "action_code"),
        ]
    )
    action_aggs = {
        f"{action}_count": f"count_if(action_code = '{code}')"
        for action, code in ACTION_CODES.items()
    }
    return (
        events.where("emp IS NOT NULL")
        .groupBy(*keys)
        .agg(*exprs(num_txn="count_if(is_sale)", **action_aggs))
    )


def _summarise_clusters(cashiers: DataFrame, segment_expr: str) -> list[Row]:
    """Collect the centroid, cost, and lexicographic min and max points of each cluster (at most four rows)."""
    cluster_aggs = exprs(
        centre=array(f"avg({rate})" for rate in _RATES),
        cost=f"count(*) * ({' + '.join(f'var_pop({rate})' for rate in _RATES)})",
        lowest=f"min({array(_RATES)})",
        highest=f"max({array(_RATES)})",
    )
    return sorted(
        cashiers.groupBy(*exprs(segment=segment_expr)).agg(*cluster_aggs).collect()
    )


def _update_centroids(clusters: list[Row]) -> list[Point]:
    """Return the centroids, reseeding one empty cluster, if any, from the highest-cost cluster with distinct points."""
    centroids = [cluster.centre for cluster in clusters]
    splittable = [cluster for cluster in clusters if cluster.lowest != cluster.highest]
    if len(centroids) < SEGMENTS and splittable:
        centroids.append(max(splittable, key=lambda cluster: cluster.cost).highest)
    return centroids


def _nearest_centroid(centroids: list[Point]) -> str:
    distances = array(
        " + ".join(
            f"pow({rate} - {coord!r}D, 2)" for rate, coord in zip(_RATES, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position({distances}, array_min({distances}))) - 1"
