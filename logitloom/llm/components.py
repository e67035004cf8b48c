"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014).

Edges point from the larger node to the smaller. Neither step increases the edge count. High-degree nodes are
pre-aggregated and joined rather than collected, and every step is checkpointed to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.frames import estimate_num_tasks
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.lookup import lookup_join
from logitloom.plans.sizing import materialize

_TASK_BYTES = 32 * 2**20


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` rows for a two-column edge list. A component's ID is its smallest node.

    The smallest node of each component is omitted, as are isolated nodes.
    """
    endpoints = F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias(
        "low"
    )
    materialized = materialize(
        pairs.select(*endpoints).filter(F.col("high") != F.col("low"))
    )
    # The edge list is far smaller than the session's shuffle partitioning assumes, and there are many iterations.
    num_partitions = estimate_num_tasks(
        pairs.sparkSession, materialized.size_bytes, _TASK_BYTES
    )
    edges = materialized.frame.coalesce(num_partitions)
    while not _is_star_forest(edges, num_partitions):
        # Small star: connect each node's smaller neighbours to its minimum neighbour.
        high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = _checkpoint_edges(
            _with_min_neighbour(edges, "high", num_partitions).select(high, "smallest"),
            num_partitions,
        )
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        low = F.coalesce("smallest", "low")
        edges = _checkpoint_edges(
            _with_min_neighbour(edges, "low", num_partitions).select("high", low),
            num_partitions,
        )
    return edges.toDF("node", "component")


def _with_min_neighbour(
    edges: DataFrame, join_key: str, num_partitions: int
) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
    return lookup_join(
        edges, materialize(min_neighbours.coalesce(num_partitions)), [join_key]
    )


def _checkpoint_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    return checkpoint(edges.toDF("high", "low").distinct().coalesce(num_partitions))


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return nodes.filter("leaf AND edges > 1").coalesce(num_partitions).isEmpty()
