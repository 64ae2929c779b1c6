"""Connected components by iterative graph contraction (Bögeholz et al., 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from returnlens.llm.tables import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map ``node`` to ``component`` for materialized edges ``a``, ``b``. A node with no row is its own label.

    Each iteration maps every node to the minimum node in its neighbourhood and contracts the edges. Iterations
    alternate between node id order, which collapses a star immediately, and hash order, which shortens any
    path by a constant fraction. Neighbours are aggregated before the shuffle, so high-degree nodes cause no skew.
    """
    mappings = []
    for step in count():
        if edges.isEmpty():
            break
        adjacency = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
        node_key, other_key = (
            xxhash64(name, lit(step)) if step % 2 else col(name)
            for name in ("node", "other")
        )
        mappings.append(
            store(
                adjacency.where(other_key < node_key)
                .groupBy("node")
                .agg(min_by("other", other_key).alias("component"))
            )
        )
        edges = store(contract_edges(edges, mappings[-1]))

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        # In later iterations a label identifies a whole group, even if the node with that id was itself relabelled.
        prev_mapping = mappings.pop()
        unmapped = components.join(prev_mapping, "node", "anti")
        components = store(
            relabel(prev_mapping, "component", components).unionByName(unmapped)
        )
    return components


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Map both endpoints to their components, then drop self-loops and duplicate edges."""
    relabelled = relabel(relabel(edges, "a", components), "b", components).where(
        col("a") != col("b")
    )
    return relabelled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component labels."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("relabelled")
    )
    joined = df.join(mapping, column, "left").withColumn(
        column, coalesce("relabelled", column)
    )
    return joined.select(*df.columns)
