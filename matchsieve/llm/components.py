"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchsieve.operators.frames import with_exprs, materialize, aggregate_exprs
from matchsieve.operators.joins import salted_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the smallest node in its component.

    `edges` has the columns `node` and `parent`, with `node` > `parent`. The edge count never
    grows, the number of iterations is logarithmic in the component size, and joins are salted to
    spread the edges of high-degree nodes across tasks.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def with_component_ids(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    output_column: str,
    row_id: str = "doc_id",
) -> DataFrame:
    """Add `output_column`, the smallest `row_id` in the connected component of `node_column`.

    `df` should be checkpointed. Null ids are ignored; a component with only null ids gets null.
    """
    node_min_ids = aggregate_exprs(
        df.groupBy(col(node_column).alias("node")), first_id=f"min({row_id})"
    )
    with_roots = node_min_ids.join(find_component_roots(edges), "node", "left")
    members = materialize(with_exprs(with_roots, root="coalesce(root, node)"))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias(output_column))
    )
    lookup = salted_join(members, [component_ids], ["root"], ["node"]).select(
        col("node").alias(node_column), output_column
    )
    return salted_join(df, [lookup], [node_column], [row_id]).select(
        *df.columns, output_column
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node.

    The result is checkpointed because AQE does not split skewed joins fed directly by an aggregate.
    """
    return materialize(aggregate_exprs(edges.groupBy("node"), lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, [grandparents], ["parent"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = salted_join(edges, [_get_min_parents(edges)], ["node"], ["parent"])
    new_edges = joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (end, is_child)"
    )
    node_stats = aggregate_exprs(
        endpoints.groupBy("end"), is_child="max(is_child)", links="count(*)"
    )
    return node_stats.filter("is_child AND links > 1").isEmpty()
