"""Connected components via iterative joins, following Liu and Tarjan (2019). No task ever holds a whole component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from highseason.sources.staging import Stage


def find_component_roots(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    Component roots get no output row. Each iteration makes a node's smallest neighbour its parent, shortcuts
    that edge to the grandparent, and rewires the node's other edges to the parents of their endpoints.
    """
    while not edges.isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        rewired = joined.filter(src != dst).groupBy(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        next_edges = stage(
            rewired.agg(
                bool_or((src != col("node")) | (dst != col("root"))).alias("changed")
            )
        )
        edges = next_edges.drop("changed")
        if next_edges.filter("changed").isEmpty():
            break
    return edges
