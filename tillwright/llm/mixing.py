"""Mixing sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

A source is first taken whole as often as its target allows. For the rest, each document draws an exponential key
divided by its quality, and the documents with the smallest keys are taken until their sizes add up. That comes down
to one cut-off key for each source, so only keys and sizes are sorted, never texts. Everything is a built-in function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwright.llm.frames import with_lookup_struct, to_valid_text, unique_column_name
from tillwright.operators.ordering import with_position, with_running_total
from tillwright.session import checkpointed

_MIN_QUALITY = 1e-9


def word_count(text: str = "text") -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return regexp_count(to_valid_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality(text: str = "text") -> Column:
    """A weight that is 1 for plain prose and halves once a tenth of the characters are markup or other symbols."""
    symbols = regexp_count(to_valid_text(text), lit(r"[#$%&*+<=>@\\^_`{|}~]"))
    return 1 / (1 + 10 * symbols / greatest(length(text), lit(1)))


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Each ``source`` with the ``weight`` 1, 2, ... ``period``, 1, 2, ..., in order of code points and null last."""
    ordered = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ordered.select(
        "source", ((col("position") - 1) % period + 1).alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, size: Column, quality: Column, **options: float
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the ``copies`` and tokens ``taken`` by the mix.

    The arguments are those of ``mix_sources``.
    """
    joined, plan, copies = _join_source_plan(docs, weights, size, quality, **options)
    size, source = _size(size), col(plan)
    added = {
        "size": size,
        "source_size": source["size"],
        "target": source["target"],
        "taken": copies * size,
    }
    return joined.withColumns(added | {"copies": copies}).drop(plan)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, quality: Column, **options: float
) -> DataFrame:
    """The rows of ``docs``, which have ``doc_id`` and ``source``, unchanged and as often as the mix takes them.

    ``weights`` has ``source`` and ``weight``. ``size`` gives a row's tokens and ``quality`` its weight in the draw.
    The sources share ``budget_share`` (1 by default) of all tokens by weight. No target exceeds ``max_epochs`` (3)
    times its source; the excess is shared out again. Documents stay whole, so a source meets its target to within
    half a document. The same ``seed`` (0) gives the same mix however the rows are ordered or partitioned.

    A null source is a source. One without a positive weight gets nothing. A null size is 0, and a quality that is
    null or not positive draws last. Rows that agree in id, null or not, size and quality draw the same key and are
    taken together. An empty table stays empty.
    """
    joined, plan, copies = _join_source_plan(docs, weights, size, quality, **options)
    return joined.withColumn(plan, explode(array_repeat(lit(0), copies))).drop(plan)


def _join_source_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> tuple[DataFrame, str, Column]:
    """The rows with their source's plan, the name of that column, and each row's number of copies."""
    size, source = _size(size), struct("source")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    draw = -log(uniform) / greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )

    slim = docs.select(source.alias("key"), draw.alias("draw"), size.alias("size"))
    draws = checkpointed(slim.groupBy("key", "draw").agg(F.sum("size").alias("size")))
    targets = _compute_source_targets(draws, weights, budget_share, max_epochs)

    # Range slices spread even the largest source over many tasks.
    summed = with_lookup_struct(
        with_running_total(draws, "size", ["draw"], ["key"]),
        col("key"),
        targets,
        "plan",
    )
    chosen = summed.where(
        "running_total - size / 2 < plan.target - plan.epochs * plan.size"
    )
    cutoffs = chosen.groupBy("key").agg(F.max("draw").alias("cutoff"))

    plan = unique_column_name(docs, "plan")
    joined = with_lookup_struct(
        docs, source, checkpointed(targets.join(cutoffs, "key", "left")), plan
    )
    return (
        joined,
        plan,
        col(plan)["epochs"] + when(draw <= col(plan)["cutoff"], 1).otherwise(0),
    )


def _size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Each source's ``size``, ``target`` and complete ``epochs``. Only one row of sums at a time leaves the cluster."""
    given = weights.selectExpr(
        "struct(source) AS key", "greatest(nanvl(double(weight), 0), 0) AS weight"
    )
    sources = (
        draws.drop("draw").unionByName(given, allowMissingColumns=True).groupBy("key")
    )
    sources = checkpointed(
        sources.agg(
            F.sum("size").alias("size"), F.sum("weight").alias("weight")
        ).fillna(0)
    )
    weight = col("weight")
    cap = col("size") * float(max_epochs)

    level = 0.0
    while True:
        is_full = cap <= weight * level
        sums = F.sum("size") * budget_share - F.sum(
            when(is_full, cap).otherwise(0)
        ), F.sum(when(~is_full, weight))
        left, open_weight = sources.agg(*sums).first()
        if not open_weight or left / open_weight <= level:
            break
        level = left / open_weight

    targets = sources.select("key", "size", least(cap, weight * level).alias("target"))
    return targets.selectExpr(
        "*", "int(coalesce(floor(try_divide(target, size)), 0)) AS epochs"
    )
