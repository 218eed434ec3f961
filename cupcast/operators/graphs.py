"""Iterative graph algorithms on edge lists.

Each iteration is a join and a partial aggregation, so no task collects all neighbours of a
high-degree node. State is checkpointed to shared storage, and each checkpoint is deleted once the
next is written.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup
from cupcast.scratch import ScratchTable, materialize, materialized

CONVERGENCE_CHECK_INTERVAL = 4

# Each node's state is three numbers, so this caps a broadcast at roughly 100 MB.
MAX_BROADCAST_NODES = 1_000_000


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` to a terminal node, returning `end` and `hops`.

    Both are null if the path enters a cycle. Pointer jumping doubles the distance per iteration.
    """
    paths = pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    checkpoint, ended_count = ScratchTable(), 0
    while True:
        paths = checkpoint.store(_jump_pointers(paths))
        previous_count = ended_count
        ended_count, total_count = paths.agg(F.count_if("ended"), F.count("*")).first()
        # A chain contains paths of every length up to its own, so no progress means only cycles remain.
        if ended_count in (previous_count, total_count):
            return paths.selectExpr(
                "node",
                "IF(ended, target, NULL) AS end",
                "IF(ended, hops, NULL) AS hops",
            )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        "node", F.struct("target", "hops", "ended").alias("ahead")
    )
    return lookup(paths, successors, {"target": "node"}).selectExpr(
        "node",
        "coalesce(ahead.target, target) AS target",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.ended, true) AS ended",
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum node of its `component`.

    An edge with one null endpoint only declares the other node. Uses the alternating large-star
    and small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond",
    which shortens long paths geometrically.
    """
    pairs = materialize(
        edge_list.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .dropna()
        .distinct()
    )
    checkpoint = ScratchTable()
    edges = pairs.where("high != low")
    changed = True
    while changed:
        edges = checkpoint.store(_small_star(_large_star(edges)))
        changed = edges.where("moved").count()
    nodes = pairs.selectExpr("explode(array(high, low)) AS node").distinct()
    return lookup(nodes, edges, {"node": "high"}).selectExpr(
        "node", "coalesce(low, node) AS component"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    return lookup(edges, _min_neighbours(edges), {"low": "high"}).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    rewired = lookup(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def damped_average(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Add a `value` to each node: `base` plus `damping` times its neighbours' weighted mean value.

    `edges` holds the `weight` between each `node` and a distinct `neighbour`, and must be symmetric.
    Iteration stops once the residual guarantees that every value is within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "Only a damping from 0 up to, but excluding, 1 has a single solution"
        )
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    can_broadcast = nodes.count() <= MAX_BROADCAST_NODES
    values = nodes.selectExpr(
        "id", f"base / {1 - damping!r}D AS value", "0D AS previous"
    )
    checkpoint = ScratchTable()
    factors = _chebyshev_factors(damping)
    with materialized(_build_transition_edges(nodes, edges)) as transitions:
        while True:
            for factor in islice(factors, CONVERGENCE_CHECK_INTERVAL):
                values = _relax(
                    transitions,
                    F.broadcast(values) if can_broadcast else values,
                    damping,
                    factor,
                )
            values = checkpoint.store(values)
            residual = values.selectExpr(
                "coalesce(max(abs(image - previous)), 0)"
            ).first()[0]
            if not math.isfinite(residual):
                raise ValueError("Bases and weights must be finite")
            if residual * damping / (1 - damping) <= tolerance:
                return lookup(
                    nodes, values.selectExpr("id", "image AS value"), ["id"]
                ).drop("id")


def _build_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edges to node ids and cluster them by id so that most aggregation happens map-side.

    A self-loop on each node carries its base and its own state through each iteration's join.
    """
    for endpoint, key in {"node": "id", "neighbour": "source"}.items():
        edges = lookup(
            edges, nodes.selectExpr("node", f"id AS {key}"), {endpoint: "node"}, "inner"
        )
    self_loops = nodes.selectExpr("id", "id AS source", "0 AS weight", "base")
    transitions = self_loops.unionByName(
        edges.select("id", "source", "weight"), allowMissingColumns=True
    )
    return transitions.hint("rebalance", "id").sortWithinPartitions("id")


def _relax(
    transitions: DataFrame, state: DataFrame, damping: float, factor: float
) -> DataFrame:
    """Compute one fixed-point iteration as `image`, then extrapolate it by `factor`."""
    weighted_mean = "coalesce(try_divide(sum(weight * value), sum(weight)), 0)"
    aggregated = (
        lookup(transitions, state.select("id", "value", "previous"), {"source": "id"})
        .groupBy("id")
        .agg(
            F.expr(f"max(base) + {damping!r}D * {weighted_mean} AS image"),
            F.expr("max(value) FILTER (WHERE base IS NOT NULL) AS previous"),
            F.expr("max(previous) FILTER (WHERE base IS NOT NULL) AS earlier"),
        )
    )
    return aggregated.selectExpr(
        "id", "image", "previous", f"earlier + {factor!r}D * (image - earlier) AS value"
    )


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield Chebyshev semi-iteration factors (Golub and Varga, 1961), which halve the iterations."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor
