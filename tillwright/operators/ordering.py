"""Running totals, row numbers and ranks over groups that are too large for one task.

A window function sends each group to a single task. These helpers range-partition the rows instead, compute a
running total within each partition, and offset it by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr

from tillwright.functions.frames import join_lookup
from tillwright.functions.sql import exprs
from tillwright.session import checkpointed


def with_range_bucket(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID, which follows that order, as ``slice``."""
    # Range boundaries are sampled, so checkpoint to keep the buckets stable across multiple reads.
    return checkpointed(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )


def with_running_total(
    df: DataFrame,
    value_expr: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_expr``, and the group's ``grand_total``.

    ``order_by`` must be unique within each group, and the ``within`` columns must not be null.
    """
    bucketed_df = with_range_bucket(df, [*within, *order_by])
    bucket_key = [*within, "slice"]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    bucket_totals_df = bucketed_df.groupBy(*bucket_key).agg(
        *exprs(_total=f"sum({value_expr})")
    )
    # These windows see one row per bucket, so their size is bounded by the number of shuffle partitions.
    offsets_df = bucket_totals_df.selectExpr(
        *bucket_key,
        f"sum(_total) OVER ({partition_clause} ORDER BY slice) - _total AS _before",
        f"sum(_total) OVER ({partition_clause}) AS grand_total",
    )
    window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.withColumn(
        "_so_far", expr(f"sum({value_expr})").over(window)
    )
    joined_df = cumulative_df.join(offsets_df, bucket_key)
    return joined_df.selectExpr(
        *df.columns, "_before + _so_far AS running_total", "grand_total"
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the consecutive 1-based row number within each group, and ``group_size``."""
    numbered_df = with_running_total(df, "1", order_by, within)
    return numbered_df.withColumnsRenamed(
        {"running_total": "position", "grand_total": "group_size"}
    )


def with_rank(
    df: DataFrame, score_col: str, within: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the rank within each group by descending ``score_col``; null for a null score.

    Ties share a rank and leave gaps. Equal scores are aggregated before ranking, so large ties do not cause skew.
    """
    df = checkpointed(df)
    score_counts_df = (
        df.where(f"{score_col} IS NOT NULL")
        .groupBy(*within, score_col)
        .agg(*exprs(tied="count(*)"))
    )
    ranks_df = with_running_total(
        score_counts_df, "tied", [desc(score_col)], within
    ).selectExpr(*within, score_col, f"CAST(running_total - tied + 1 AS INT) AS {name}")
    return join_lookup(df, ranks_df, [*within, score_col], "left").select(
        *df.columns, name
    )
