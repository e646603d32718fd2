"""Iterative graph algorithms on DataFrames of (source, target) edges.

Each pass is a join and an aggregation whose result is materialized to shared storage, so losing an
executor requires recomputing at most one pass.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.ranking import get_top_n_per_group
from cartwake.operators.sequences import slice_rows
from cartwake.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    create_isolated_session,
)
from cartwake.storage import materialize

_STEPS_PER_PASS = 10
_MAX_PASSES = 500

# Steps are so short that overhead dominates any task with fewer edges than this.
_LEAST_EDGES_PER_TASK = 50_000

# A task holds its source node values in memory, so add another task per core above this size.
_MOST_EDGES_PER_TASK = 1_000_000

# All steps share the same skew-free plan, so compile it once and skip adaptive re-planning.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class LinearSystem:
    """Iterative solver for value(node) = base(node) + sum(weight * value(source)) over in-edges.

    `edges` has columns (source, target, weight) and `nodes` has (node, base). Edges are mapped to
    integer node IDs, partitioned once and cached, so a step shuffles only the per-target sums. To
    avoid skew, the edges of a hub such as the home page are split into shards, and its value is
    replicated to each. Steps run in an isolated session to leave the caller's config unchanged.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self._nodes = materialize(
            nodes.withColumn("id", F.monotonically_increasing_id())
        )
        # Spark's skew join handling only applies if the join shares no stage with an earlier one.
        edges = _relabel_edges(
            materialize(edges), disable_broadcast(self._nodes.select("node", "id"))
        )
        # A zero-weight self-loop carries each node's base and keeps the node in every result.
        self_loops = self._nodes.selectExpr(
            "id AS source", "id AS target", "0D AS weight", "base"
        )
        isolated_spark = create_isolated_session(
            nodes.sparkSession, _STATIC_PLAN_SETTINGS
        )
        all_edges = materialize(
            edges.unionByName(self_loops, allowMissingColumns=True), isolated_spark
        )

        edge_count = all_edges.count()
        isolated_spark.conf.set(
            SHUFFLE_PARTITIONS, _compute_tasks_per_step(isolated_spark, edge_count)
        )
        self._links, self._key = _shard_edges(all_edges, edge_count)

    def iterate(self, steps: int) -> DataFrame:
        """Return the nodes with their `value` after `steps` iterations from the base values."""
        with self._in_place() as (edges, initial_state):
            return self._result(self._pass(edges, initial_state, steps))

    def solve(self, tolerance: float) -> DataFrame:
        """Return the nodes with their `value` once a step's relative change is within `tolerance`.

        Base values must be positive, and each node's outgoing weights must sum to less than 1.
        Total mass is the slowest to converge under plain iteration, so after each pass the edge
        flow is rescaled until the mass lost per step equals the sum of the base values, as it does
        at the fixed point. If a step loses no mass, no solution exists and ArithmeticError is
        raised immediately.
        """
        base = F.col("base")
        value = F.col("value")
        delta = F.col("value") - F.col("previous")
        with self._in_place() as (edges, state):
            for _ in range(_MAX_PASSES):
                state = self._pass(edges, state, _STEPS_PER_PASS)
                max_relative_change, scale = state.select(
                    F.max(F.abs(delta) / value),
                    F.try_divide(F.sum(base), F.sum(base - delta)),
                ).first()
                if not max_relative_change or max_relative_change <= tolerance:
                    return self._result(state)
                if scale is None or not 0 < scale < math.inf:
                    raise ArithmeticError(
                        "the values diverge: the edges pass on all they get"
                    )
                state = state.withColumn("value", base + scale * (value - base))
        raise ArithmeticError(
            f"values still change by {max_relative_change:g} after {_MAX_PASSES} passes"
        )

    @contextmanager
    def _in_place(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the edges, partitioned by join key and cached, and the initial (base) values."""
        self_loops = self._links.filter(F.col("base").isNotNull())
        edges = self._links.repartition(*self._key).persist()
        try:
            yield edges, self_loops.selectExpr(
                "source AS id", "shards", "base AS value"
            )
        finally:
            edges.unpersist()

    def _pass(self, edges: DataFrame, state: DataFrame, steps: int) -> DataFrame:
        """Run `steps` iterations and return each node's latest `value` and `previous` value."""
        shard_exprs = (
            ["explode(sequence(0, shards - 1)) AS shard"]
            if "shard" in self._key
            else []
        )
        is_self_loop = F.col("base").isNotNull()
        aggregates = [
            F.sum(F.coalesce("base", F.col("weight") * F.col("value"))).alias("value"),
            F.max(F.when(is_self_loop, F.col("value"))).alias("previous"),
            F.max(F.when(is_self_loop, F.col("shards"))).alias("shards"),
            F.max("base").alias("base"),
        ]
        for _ in range(steps):
            source_values = state.selectExpr(
                "id AS source", *shard_exprs, "value"
            ).hint("shuffle_hash")
            state = (
                edges.join(source_values, self._key)
                .groupBy(F.col("target").alias("id"))
                .agg(*aggregates)
            )
        return materialize(state)

    def _result(self, state: DataFrame) -> DataFrame:
        values = materialize(state.select("id", "value"), self._nodes.sparkSession)
        return self._nodes.join(disable_broadcast(values), "id").drop("id")


def disable_broadcast(nodes: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a per-node DataFrame is not broadcast.

    Spark decides whether to broadcast by compressed size. URLs and sequential IDs compress so well
    that a table under the broadcast threshold can be many times larger in memory.
    """
    return nodes.hint("merge")


def _compute_tasks_per_step(spark: SparkSession, size: int) -> int:
    """Return the task count for `size` edges, capped at the session's shuffle partitions.

    Prefers a few large tasks spread evenly across cores, because in every step each task, however
    small, reports metrics for the entire plan of its pass.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = 1 + size // (cores * _MOST_EDGES_PER_TASK)
    return min(
        get_shuffle_partitions(spark),
        2 + size // _LEAST_EDGES_PER_TASK,
        tasks_per_core * cores,
    )


def _shard_edges(edges: DataFrame, size: int) -> tuple[DataFrame, list[str]]:
    """Return the edges with their source's shard count (`shards`), and the partitioning columns."""
    max_shard_rows = slice_rows(edges.sparkSession, size)
    shard_count = F.ceil(F.count("*") / max_shard_rows).cast("int").alias("shards")
    hubs = materialize(
        edges.groupBy("source").agg(shard_count).filter(F.col("shards") > 1)
    )
    if hubs.isEmpty():
        return edges.withColumn("shards", F.lit(1)), ["source"]
    edges = edges.join(hubs, "source", "left").fillna({"shards": 1})
    return edges.withColumn("shard", F.pmod(F.hash("target"), "shards")), [
        "source",
        "shard",
    ]


def shortest_paths(nodes: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Return each node's minimum hop count from `start` (`depth`) and first predecessor (`via`).

    Each pass relaxes the outgoing edges of the nodes updated in the previous pass. It also applies
    pointer jumping: each node keeps two ancestor pointers whose distance doubles per pass. A long
    chain, such as a crawler's path, therefore takes O(log n) passes regardless of the direction in
    which it was traversed. Pointers prefer the edges with the lowest `age`.
    """
    node_count = nodes.count()
    pointers = _init_ancestor_pointers(edges)
    state = materialize(
        nodes.filter(F.col("node") == start).selectExpr(
            "node", "0L AS depth", "true AS changed"
        )
    )
    jump_distance = 1
    while not state.filter("changed").isEmpty():
        frontier = state.filter("changed").selectExpr("node AS source", "depth")
        candidates = edges.join(frontier, "source").selectExpr(
            "target AS node", "depth + 1 AS depth"
        )
        if 1 < jump_distance < node_count:
            pointers = _double_pointers(pointers)
            jumps = pointers.join(
                state.selectExpr("node AS ancestor", "depth"), "ancestor"
            )
            candidates = candidates.union(
                jumps.select("node", F.col("depth") + jump_distance)
            )
        jump_distance *= 2
        state = materialize(
            state.selectExpr("node", "depth", "depth AS before")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("depth").alias("depth"), F.min("before").alias("before"))
            .selectExpr("node", "depth", "NOT depth <=> before AS changed")
        )
    predecessors = (
        edges.join(state.selectExpr("node AS source", "depth"), "source")
        .groupBy(F.col("target").alias("node"))
        .agg(F.min_by("source", F.struct("depth", "source")).alias("via"))
    )
    paths = nodes.join(state, "node", "left").join(predecessors, "node", "left")
    return paths.selectExpr("node", "int(depth)", "if(depth > 0, via, NULL) AS via")


def _init_ancestor_pointers(edges: DataFrame) -> DataFrame:
    """Return (node, lane, ancestor, next_lane) for each node's two oldest incoming edges.

    `lane` is the edge's rank, 1 or 2. A path continues along the ancestor's lane 1, unless that
    leads straight back to the node.
    """
    in_edges = get_top_n_per_group(edges, "target", ["age", "source"], 2, "lane")
    in_edges = materialize(
        in_edges.selectExpr("target AS node", "lane", "source AS ancestor")
    )
    next_hops = in_edges.filter("lane = 1").selectExpr(
        "node AS ancestor", "ancestor AS beyond"
    )
    return in_edges.join(next_hops, "ancestor", "left").selectExpr(
        "node", "lane", "ancestor", "if(beyond = node, 2, 1) AS next_lane"
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    first_jump = pointers.toDF("node", "lane", "middle", "middle_lane")
    second_jump = pointers.toDF("middle", "middle_lane", "ancestor", "next_lane")
    return materialize(
        first_jump.join(second_jump, ["middle", "middle_lane"]).select(pointers.columns)
    )


def components(edges: DataFrame) -> DataFrame:
    """Return the connected components of the undirected `edges` as (node, component).

    A component is labelled with one of its members. Each pass contracts every node into its
    neighbour with the lowest hash. Reseeding the hash per pass shrinks any graph by a constant
    fraction, so even a long chain takes O(log n) passes.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        endpoint = F.explode(F.array("source", "target"))
        neighbours = edges.withColumn("node", endpoint).withColumn("near", endpoint)
        representative = F.min_by(
            "near", F.struct(F.xxhash64("near", F.lit(len(mappings))), "near")
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = _simplify_edges(_relabel_edges(edges, mapping))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using the (old, new) pairs in `mapping`."""
    for endpoint in ("source", "target"):
        edges = (
            edges.join(mapping.toDF(endpoint, "new"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("new", endpoint)
        )
    return edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("source", "target"), F.greatest("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return materialize(
        non_loop_edges.select(*sorted_endpoints).toDF("source", "target").distinct()
    )
