"""Connected components of an undirected graph, as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al. (2014,
"Connected Components in MapReduce and Beyond"), which converge in O(log^2 n) rounds.
Each half of a round is one aggregation (minimum neighbour per node, combined map-side)
and one join, in which adaptive execution can split the edges of a hub node.  Edges of every round are
written to the work folder and read back, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.operators.skew import per_key
from certreg.session import materialize

#: Edges of the components that one task searches together; larger components are searched in rounds.
LOCAL_EDGES = 200_000


def _orient(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, no loops, no repeats."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = per_key(sym, "a", F.least(F.min("b"), F.min("a")).alias("m"))
    # For each node u and neighbour v > u: edge (v, m(u)).
    return _orient(sym.where(F.col("b") > F.col("a")).join(m, "a")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    # In oriented edges, the neighbours of a below it are exactly its b's.
    m = per_key(e, "a", F.min("b").alias("m"))
    j = e.join(m, "a")
    return _orient(j.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(j.select(F.col("a"), F.col("m").alias("b"))))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no centre has one.

    Both rounds keep the components of the graph, so once the oriented edges form stars
    (each leaf pointing at a centre smaller than it) every centre is the smallest node of
    its component.  One aggregation answers it: a node seen as a leaf more than once, or
    both as a leaf and as a centre, means more rounds are needed.
    """
    roles = (e.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(e.select(F.col("b").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    bad = (roles.groupBy("node").agg(F.sum("leaf").alias("l"), F.max("centre").alias("c"))
           .where((F.col("l") > 1) | ((F.col("l") == 1) & (F.col("c") == 1))))
    return bad.limit(1).count() == 0


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work_dir: str,
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) with component = the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b`` (undirected).
    """
    nodes.select("node").distinct().write.mode("overwrite").parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    _orient(edges).write.mode("overwrite").parquet(f"{work_dir}/round=start")
    e = spark.read.parquet(f"{work_dir}/round=start")
    for i in range(max_rounds):
        if _is_star_forest(e):
            break
        path = f"{work_dir}/round={i:04d}"
        _small_star(_large_star(e)).write.mode("overwrite").parquet(path)
        e = spark.read.parquet(path)
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every component is a star whose centre is its smallest node.
    centre = e.groupBy("a").agg(F.min("b").alias("component"))
    all_nodes = nodes.select("node").unionByName(e.select(F.col("a").alias("node"))) \
        .unionByName(e.select(F.col("b").alias("node"))).distinct()
    return (all_nodes.join(centre.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _search_backwards(edges: pd.DataFrame) -> pd.DataFrame:
    """Nearest goals over whole components: all nodes one step before those known, step by step."""
    before, found, steps = defaultdict(list), [], 0
    for a, b in zip(edges["a"], edges["b"], strict=True):
        before[b].append(a)
    reached = {b: {b} for b in edges.loc[edges["is_goal"], "b"]}
    known = set(reached)
    while reached:
        steps, last, reached = steps + 1, reached, {}
        for node, goals in last.items():
            for a in before[node]:
                if a not in known:
                    reached.setdefault(a, set()).update(goals)
        known.update(reached)
        found += [(node, goal, steps) for node, goals in reached.items() for goal in goals]
    return pd.DataFrame(found, columns=["node", "goal", "steps"])


def nearest_goals(spark: SparkSession, edges: DataFrame, goals: DataFrame, work_dir: str, local_edges: int = LOCAL_EDGES) -> DataFrame:
    """(node, goal, steps): the goals that each other node reaches in the fewest steps along ``edges`` (a to b).

    ``goals`` has a column ``node``.  A step costs a round of Spark jobs, so that long chains
    would take very long.  Nodes that can reach each other lie in one component, and a task
    searches many small components at once, whatever the length of their paths.  Only
    components of more than ``local_edges`` edges are searched in rounds, which need one
    round per step of the longest shortest path.
    """
    targets = goals.select(F.col("node").alias("b"), F.lit(True).alias("is_goal"))
    # No shortest path leads through a goal, so edges that leave one are not needed.
    edges = materialize(edges.where("a <> b").distinct().join(goals.select(F.col("node").alias("a")), "a", "left_anti")
                        .join(targets, "b", "left").select("a", "b", F.coalesce("is_goal", F.lit(False)).alias("is_goal")), "steps")
    # A goal does not connect the paths that end in it: each side keeps the goal for itself.
    inner = edges.where("not is_goal")
    component = connected_components(spark, edges.select(F.col("a").alias("node")), inner.select("a", "b"), f"{work_dir}/components")
    placed = materialize(edges.join(component.select(F.col("node").alias("a"), "component"), "a"), "placed_steps")
    sizes = placed.groupBy("component").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > local_edges).select("component")
    tasks = max(1, -(-placed.count() // local_edges))
    small = placed.join(large, "component", "left_anti").withColumn("task", F.pmod(F.xxhash64("component"), F.lit(tasks)))
    schema = "node string, goal string, steps long"
    found = [small.groupBy("task").applyInPandas(lambda some: _search_backwards(some), schema)]
    rest = placed.join(large, "component", "left_semi")
    reached, steps = rest.where("is_goal").select(F.col("a").alias("node"), F.col("b").alias("goal")), 1
    known = None
    while True:
        reached = materialize(reached, f"reached-{steps}")
        if reached.isEmpty():
            break
        found.append(reached.withColumn("steps", F.lit(steps).cast("long")))
        done = reached.select("node").distinct()
        known = done if known is None else known.unionByName(done)
        reached = (rest.join(reached.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "goal").distinct()
                   .join(known, "node", "left_anti"))
        steps += 1
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
