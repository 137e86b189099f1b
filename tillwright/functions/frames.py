"""DataFrame union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``n_rows`` is within the threshold. Assumes narrow rows."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a lookup table in a way that lets Spark split skewed keys across tasks.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits skewed partitions,
    but only if both sides come directly from a shuffle and nothing downstream relies on the join's partitioning, which
    rules out a lookup just aggregated on the join keys. Also joining on a hash of the keys meets both conditions.
    """
    key_hash = f"hash({', '.join(on)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")
