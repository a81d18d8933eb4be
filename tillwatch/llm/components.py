"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tillwatch.operators.lookup import skew_join
from tillwatch.session import checkpoint


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    return checkpoint(pairs.toDF("node", "parent").filter("node != parent").distinct())


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = skew_join(edges, grandparents, ["parent"], "left", spread_by="node")
    return _distinct_edges(joined_df.select("node", coalesce("least", "parent")))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    joined_df = skew_join(edges, _min_parents(edges), ["node"], spread_by="parent")
    return _distinct_edges(
        joined_df.selectExpr("if(parent = least, node, parent)", "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr(
        "inline(array(struct(node AS id, 1), struct(parent AS id, 0))) AS (id, up)"
    )
    stats = nodes.groupBy("id").agg(
        F.max("up").alias("has_parent"), count("*").alias("degree")
    )
    return stats.filter("has_parent = 1 AND degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no output row. The number of iterations is logarithmic in the component size,
    and no task has to hold an entire component or adjacency list.
    """
    edges = _distinct_edges(
        pairs.select(greatest(*pairs.columns), least(*pairs.columns))
    )
    while not _is_star_forest(edges):
        edges = _large_star_step(_small_star_step(edges))
    return edges.toDF("node", "root")
