"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tillwright.functions.frames import join_lookup
from tillwright.functions.sql import exprs, named_struct
from tillwright.session import checkpointed


def connected_components(
    nodes: DataFrame, links: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add a ``component`` label to ``nodes``, shared by two nodes if and only if a path connects them.

    ``nodes`` has a ``node`` column and ``links`` holds edges between ``a`` and ``b``; each ``within`` group is a
    separate graph. Each iteration maps every node to the lowest-hash node among itself and its neighbours. This
    shrinks any graph by a constant factor on average, so even a long path needs only a logarithmic number of
    progressively cheaper iterations.
    """
    mappings = []
    for iteration in count():
        distinct_links = (
            links.where("a <> b")
            .selectExpr(*within, "least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        links = checkpointed(distinct_links)
        if links.isEmpty():
            break
        mappings.append(_leaders(links, within, iteration))
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1], within), "b", mappings[-1], within
        )

    # Compose the mappings in reverse, starting from the last and smallest, so each is joined only once.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = _relabel_nodes(mappings[-1], "leader", last_mapping, within)
    labelled = nodes.selectExpr("*", "node AS component")
    return (
        _relabel_nodes(labelled, "component", mappings[0], within)
        if mappings
        else labelled
    )


def _leaders(links: DataFrame, within: Sequence[str], draw: int) -> DataFrame:
    def build_sort_key(node_col: str) -> str:
        return named_struct(lot=f"xxhash64({draw}, {node_col})", node=node_col)

    adjacency = links.selectExpr(*within, "stack(2, a, b, b, a) AS (node, neighbour)")
    return adjacency.groupBy(*within, "node").agg(
        *exprs(
            leader=f"least({build_sort_key('node')}, min({build_sort_key('neighbour')})).node"
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, within: Sequence[str]
) -> DataFrame:
    lookup = mapping.selectExpr(*within, f"node AS {column}", "leader AS _leader")
    columns = (
        f"coalesce(_leader, {name}) AS {name}" if name == column else name
        for name in df.columns
    )
    return join_lookup(df, lookup, [*within, column], "left").selectExpr(*columns)
