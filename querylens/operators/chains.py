"""Reformulation chains: every query's root, depth and id path.

Parent links form a forest with some breaks (a parent missing from the log)
and some cycles. Walking it level by level takes one join per level, so a
long chain costs as many Spark jobs as it has links. Pointer jumping needs
only about ``log2(depth)`` rounds: each unresolved query keeps a pointer to
an ancestor and the ids walked so far, and every round replaces the pointer
with the ancestor's own pointer, doubling the distance covered. A query
resolves as soon as its pointer reaches a resolved query (a root, or a
query already known to hang below a root or below a break).

A round in which no query resolves proves the remaining queries can only
sit on or below a cycle: the unresolved query closest to its chain's end
always resolves in a round. Those queries are reported as unreachable.

Each round's new state is written to the session's checkpoint folder and
read back, so lineage stays short, a lost executor only recomputes one
round, and join size estimates do not compound across rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio
from querylens.operators.clicks import clicked_query_ids
from querylens.operators.common import distinct_queries, materialize, materialize_counted
from querylens.session import checkpoint_root


def _resolve(nodes: DataFrame, with_path: bool) -> DataFrame:
    """Pointer jumping over ``(query_id, parent_query_id)``.

    Returns ``query_id, root_query_id, chain_depth`` and, with ``with_path``,
    ``reformulation_path``; root and depth are NULL for queries below a
    break or a cycle.
    """
    checkpoint_root(nodes.sparkSession)
    empty_path = F.array().cast("array<bigint>")
    base = nodes.select(
        "query_id",
        F.col("parent_query_id").alias("ptr"),
        F.lit(1).cast("long").alias("hops"),
        F.array(F.col("query_id")).alias("seg") if with_path else empty_path.alias("seg"),
    )
    resolved = (base.where(F.col("ptr").isNull())
                .select("query_id", F.col("query_id").alias("root_query_id"),
                        F.lit(1).cast("int").alias("chain_depth"), F.col("seg").alias("path"),
                        F.lit(True).alias("reached")))
    pending = base.where(F.col("ptr").isNotNull())
    resolved = materialize(resolved, "chains")
    pending, waiting, _ = materialize_counted(pending.withColumn("_all", F.lit(True)), "_all", "chains")
    pending = pending.drop("_all")

    while waiting:
        r = resolved.select(F.col("query_id").alias("ptr"), F.col("root_query_id").alias("_root"),
                            F.col("chain_depth").alias("_depth"), F.col("path").alias("_path"),
                            F.col("reached").alias("_reached"))
        p = pending.select(F.col("query_id").alias("ptr"), F.col("ptr").alias("_next"),
                           F.col("hops").alias("_hops"), F.col("seg").alias("_seg"),
                           F.lit(True).alias("_pending"))
        step = pending.join(r, "ptr", "left").join(p, "ptr", "left")
        hit = F.col("_reached").isNotNull()
        # A pointer to a query that is neither resolved nor pending points outside the log.
        broken = ~hit & F.col("_pending").isNull()
        done = hit | broken
        reached = hit & F.col("_reached")
        # One write per round holds both outcomes; the two halves are read back from it.
        outcome = step.select(
            "query_id", done.alias("_done"),
            F.when(reached, F.col("_root")).alias("root_query_id"),
            F.when(reached, F.col("_depth") + F.col("hops")).cast("int").alias("chain_depth"),
            F.when(reached, F.concat(F.col("_path"), F.col("seg")))
            .when(~done, F.concat(F.col("_seg"), F.col("seg"))).alias("path"),
            F.coalesce(reached, F.lit(False)).alias("reached"),
            F.when(~done, F.col("_next")).alias("ptr"),
            F.when(~done, F.col("hops") + F.col("_hops")).alias("hops"))
        outcome, total, finished = materialize_counted(outcome, "_done", "chains")
        if finished == 0:
            break
        resolved = resolved.unionByName(outcome.where(F.col("_done")).select(
            "query_id", "root_query_id", "chain_depth", "path", "reached"))
        pending = outcome.where(~F.col("_done")).select(
            "query_id", "ptr", "hops", F.col("path").alias("seg"))
        waiting = total - finished

    stuck = pending.select("query_id", F.lit(None).cast("bigint").alias("root_query_id"),
                           F.lit(None).cast("int").alias("chain_depth"),
                           F.lit(None).cast("array<bigint>").alias("path"),
                           F.lit(False).alias("reached"))
    out = resolved.unionByName(stuck).drop("reached")
    if with_path:
        return out.withColumnRenamed("path", "reformulation_path")
    return out.drop("path")


def chain_roots(queries: DataFrame) -> DataFrame:
    """Every query's chain root and depth; NULL for queries below a break or a cycle."""
    nodes = distinct_queries(queries, "parent_query_id")
    return _resolve(nodes, with_path=False).orderBy("query_id")


def reformulation_chains(queries: DataFrame) -> DataFrame:
    """Every query reachable from a root, with its depth and the id path from the root."""
    nodes = distinct_queries(queries, "parent_query_id")
    reached = _resolve(nodes, with_path=True).where(F.col("root_query_id").isNotNull())
    details = distinct_queries(queries, "session_id", "query_text", "submitted_at")
    return (
        reached.join(details, "query_id")
        .select("session_id", F.col("chain_depth").alias("depth"), "query_id", "query_text",
                "submitted_at", "reformulation_path")
        .orderBy("session_id", "submitted_at", "query_id")
    )


def reformulation_success(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Share of chains whose last query was clicked, by chain length and category of the first query.

    Every query without refinements ends a chain of its own. Queries on or below a cycle or a
    missing parent belong to none.
    """
    nodes = distinct_queries(queries, "parent_query_id")
    refined = nodes.where(F.col("parent_query_id").isNotNull()).select(F.col("parent_query_id").alias("query_id"))
    ends = (_resolve(nodes, with_path=False).where(F.col("root_query_id").isNotNull())
            .join(refined, "query_id", "left_anti").join(clicked_query_ids(clicks), "query_id", "left"))
    roots = distinct_queries(queries.where(F.col("parent_query_id").isNull()), "query_category").select(
        F.col("query_id").alias("root_query_id"), F.col("query_category").alias("root_category"))
    return (ends.join(roots, "root_query_id").groupBy(F.col("chain_depth").alias("depth"), "root_category")
            .agg(F.count(F.lit(1)).alias("chains"), F.count_if(F.col("clicked").isNotNull()).alias("successful_chains"))
            .withColumn("success_pct", rounded_ratio(F.col("successful_chains"), F.col("chains"), 2, 100, 5)))
