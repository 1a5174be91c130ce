"""Distributed connected components using hooking and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from barbwatch.scratch import Store


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id. Unlabelled nodes keep their own id."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _compress_paths(parents: DataFrame, store: Store) -> DataFrame:
    """Flatten a forest by pointer doubling."""
    while True:
        children = parents.select(col("node").alias("component"))
        if not parents.join(children, "component", "left_semi").count():
            return parents
        parents = store(relabel(parents, "component", parents))


def merge_components(
    edges: DataFrame, store: Store, labels: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``edges`` has columns ``a`` and ``b``. To update existing ``labels`` incrementally, pass the
    edges between their components. Each iteration hooks every node to its smallest neighbour and
    contracts the trees, so two iterations at least halve the node count. High-degree nodes are
    aggregated map-side before each shuffle, and every join reads a materialized table so that
    adaptive query execution can split skewed partitions.
    """
    edges = store(edges.filter(col("a") != col("b")))
    if labels is None:
        labels = edges.select(
            col("a").alias("node"), col("b").alias("component")
        ).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("component")
        )
        roots = _compress_paths(store(parents), store)
        labels = relabel(labels, "component", roots).unionByName(roots)
        contracted = relabel(relabel(edges, "a", roots), "b", roots)
        edges = store(contracted.filter(col("a") != col("b")).distinct())
    return store(labels)
