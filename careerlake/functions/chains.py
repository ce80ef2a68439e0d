"""Distributed walks over parent/child pointers.

Chat histories are trees stored as adjacency lists.  Collecting a thread
into one task would put a very long thread on one executor, so walks are
done with joins instead:

* :func:`chain_positions` -- pointer jumping: every node learns the head of
  its chain and its distance from it in ``O(log length)`` self-joins;
* :func:`ancestors` -- all ancestors of many start nodes.  Tables of each
  node's 1st, 2nd, 4th, 8th ... ancestor double the known part of every path in
  each round, so the rounds grow with the logarithm of the depth;
* :func:`walk_up` -- the same for paths that run into a cycle: one join per
  level, stopping at missing parents and at repeats.

Each round is checkpointed into the session's checkpoint folder to keep
the lineage short.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_positions(nodes: DataFrame, max_length: int) -> DataFrame:
    """Head and distance of every node along ``prev`` pointers.

    ``nodes`` has ``id`` (unique) and ``prev`` (the node before it, or null).
    Returns ``id, head, dist``: ``head`` is reached by following ``prev``
    until it is null and ``dist`` counts the steps.  Nodes on a cycle never
    reach a head; they come back with ``head`` null.
    """
    state = nodes.select("id", F.coalesce("prev", "id").alias("r"),
                         F.when(F.col("prev").isNull(), 0).otherwise(1).alias("d"))
    rounds = max(1, math.ceil(math.log2(max(2, max_length)))) + 1
    for _ in range(rounds):
        other = state.select(F.col("id").alias("r"), F.col("r").alias("r2"), F.col("d").alias("d2"))
        state = _cut(state.join(other, "r", "left").select(
            "id", F.coalesce("r2", "r").alias("r"), (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d")))
    # A head points at itself; anything else did not converge (a cycle).
    heads = state.filter(F.col("r") == F.col("id")).select(F.col("id").alias("r"), F.lit(True).alias("_h"))
    out = state.join(heads, "r", "left")
    return out.select("id", F.when(F.col("_h"), F.col("r")).alias("head"),
                      F.when(F.col("_h"), F.col("d")).alias("dist"))


def walk_up(starts: DataFrame, parents: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Walk from every start along parent pointers.

    ``starts``: ``start_id``; ``parents``: ``id, parent`` (unique ids).
    Returns ``start_id, step, node`` with step 0 the start itself, stopping
    at a null or missing parent or at a node already visited by that walk.
    """
    known = parents.select("id", "parent")
    frontier = starts.select("start_id", F.col("start_id").alias("node"), F.lit(0).alias("step")) \
        .join(known.select(F.col("id").alias("node")), "node", "left_semi")
    visited = frontier
    for _ in itertools.count() if max_steps is None else range(max_steps):
        nxt = frontier.join(known.withColumnRenamed("id", "node"), "node") \
            .filter(F.col("parent").isNotNull()) \
            .select("start_id", F.col("parent").alias("node"), (F.col("step") + 1).alias("step")) \
            .join(known.select(F.col("id").alias("node")), "node", "left_semi") \
            .join(visited.select("start_id", "node"), ["start_id", "node"], "left_anti")
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(nxt))
        frontier = nxt
    return visited.select("start_id", "step", "node")


def ancestors(starts: DataFrame, parents: DataFrame) -> DataFrame:
    """Every start with its ancestors, in as many rounds as the longest path's length has binary digits.

    Takes and returns what :func:`walk_up` does, with the same result.
    """
    known = _cut(parents.select("id", "parent"))
    nodes = known.count()
    lifts = [_cut(known.join(known.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", F.col("parent").alias("up")))]
    while not lifts[-1].isEmpty() and 1 << len(lifts) - 1 <= nodes:
        further = lifts[-1].select(F.col("id").alias("up"), F.col("up").alias("further"))
        lifts.append(_cut(lifts[-1].join(further, "up").select("id", F.col("further").alias("up"))))
    path = starts.select("start_id", F.col("start_id").alias("node"), F.lit(0).alias("step")).join(known.select(F.col("id").alias("node")), "node", "left_semi")
    # Only a path that meets a cycle is longer than there are nodes.
    endless = lifts.pop().select(F.col("id").alias("start_id"))
    circling = None if endless.isEmpty() else walk_up(_cut(starts.join(endless, "start_id", "left_semi")), known)
    path = path if circling is None else path.join(endless, "start_id", "left_anti")
    for exponent, lift in enumerate(lifts):
        ahead = path.join(lift.withColumnRenamed("id", "node"), "node").select("start_id", F.col("up").alias("node"), (F.col("step") + (1 << exponent)).alias("step"))
        path = _cut(path.select("start_id", "node", "step").unionByName(ahead))
    path = path.select("start_id", "step", "node")
    return path if circling is None else path.unionByName(circling)
