"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from escale.llm.joins import skew_join, materialize
from escale.operators.frames import aggregate


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither roots nor single-parent leaves, with their `smallest` parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes = aggregate(endpoints, ["node"], smallest="min(parent)", n_rows="count(*)")
    return materialize(nodes.filter("smallest IS NOT NULL AND n_rows > 1"))


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    parents = unsettled.withColumnRenamed("node", "parent")
    joined = skew_join(edges, parents, "parent", "node", "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = skew_join(edges, unsettled, "node", "parent", "left")
    return joined.selectExpr(
        "if(smallest < parent, parent, node) AS node",
        "coalesce(smallest, parent) AS parent",
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a smaller `parent`.

    Returns `node` and `root` columns, with no rows for the roots themselves. The edge count never
    grows, the step count is polylogarithmic, and each step is materialized to the shared folder.
    """
    step, next_step = _small_star, _large_star
    while True:
        edges = materialize(edges.select("node", "parent").distinct())
        unconverged = _unconverged_nodes(edges)
        if unconverged.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        edges, step, next_step = step(edges, unconverged), next_step, step
