"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph whose ``edges`` link columns ``a`` and ``b``.

    Returns each ``node`` that is linked to another, with its ``component`` (the smallest reachable node) and
    that component's ``size``.

    In each iteration, every node merges into the node with the smallest hash among itself and its neighbours.
    This shrinks the graph by a constant factor regardless of its shape, so even long chains converge in a
    logarithmic number of iterations, and no adjacency list is ever built.
    """
    edges = materialize(_normalize_edges(edges))
    merge_history = []
    for iteration in count():
        targets = materialize(_choose_merge_targets(edges, iteration))
        merge_history.append(targets)
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", targets), "b", targets)
            )
        )
        if not edge_count:
            break

    # Compose the merges in reverse order so that the small tables are joined first.
    roots = merge_history.pop()
    while merge_history:
        roots = _relabel_nodes(merge_history.pop(), "target", roots)
    roots = materialize(roots)
    components = roots.groupBy("target").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return roots.join(enable_skew_split(components, "target"), "target").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(column: str) -> str:
        # Rank by raw id in the first iteration, so any star centred on its smallest node collapses immediately.
        return f"xxhash64({column}, {iteration})" if iteration else column

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({rank_expr('a')} <= {rank_expr('b')}, a, b) AS target",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(target, {rank_expr('target')}) AS target")
    )


def _relabel_nodes(df: DataFrame, column: str, merge_targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    mapping = merge_targets.selectExpr(f"node AS {column}", "target AS _moved")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )
