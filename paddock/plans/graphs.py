"""Graph scores over drivers, computed by iterating DataFrame joins.

Each iteration is one join of the edge list with the current scores and one
aggregation; lineage is cut with ``checkpoint()`` (written under
``spark.checkpoint.dir``) every few iterations so the plan stays small and a
lost executor recomputes from the last checkpoint, not from the start.
Only one scalar per batch of iterations (a convergence measure) reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.operators import components
from paddock.plans.curated import results_in_current_races
from paddock.session import shared_dir

DAMPING = 0.85


def _finish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return (results_in_current_races(spark, data_dir, ["driver_id", "position_order"])
            .where(F.col("driver_id").isNotNull()))


def finisher_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (drivers with a result) and weighted edges to the driver who finished directly ahead."""
    res = _finish_orders(spark, data_dir)
    nodes = res.select("driver_id").distinct()
    ahead = res.select("race_id", F.col("driver_id").alias("dst"),
                       (F.col("position_order") + 1).alias("position_order"))
    edges = (res.where(F.col("position_order") > 1).select("race_id", F.col("driver_id").alias("src"),
                                                           "position_order")
             .join(ahead, ["race_id", "position_order"])
             .groupBy("src", "dst").agg(F.count("*").alias("weight")))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
             iterations_per_check: int = 10) -> DataFrame:
    """Stationary PageRank by power iteration; scores sum to 1.

    A node passes ``damping`` of its score along its out-edges in proportion
    to weight; nodes without out-edges spread theirs evenly over all nodes;
    ``1 - damping`` is spread evenly.

    Whatever is spread evenly only scales all scores alike, so the iteration
    leaves out what nodes without out-edges would spread and divides by the
    total at the end. An iteration is then one join and one aggregation.
    Iterations run in batches; after each the scores are checkpointed, and the
    loop ends once the last iteration changed them by less than ``tol`` in
    all. Each iteration shrinks the change by ``damping``, so it always ends.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(None).cast("double").alias("score"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out_weight")).alias("share"))
             .checkpoint(eager=True))
    ids = nodes.select("driver_id").checkpoint(eager=True)
    base = F.lit((1.0 - damping) / n)

    def step(current: DataFrame) -> DataFrame:
        flow = (links.join(current.withColumnRenamed("driver_id", "src"), "src")
                .groupBy(F.col("dst").alias("driver_id"))
                .agg(F.sum(F.col("share") * F.col("score")).alias("inflow")))
        return ids.join(flow, "driver_id", "left").select("driver_id", (base + F.coalesce("inflow", F.lit(0.0))).alias("score"))

    scores, change = ids.withColumn("score", base), tol
    while change >= tol:
        for _ in range(iterations_per_check - 1):
            scores = step(scores)
        last = scores.checkpoint(eager=True)
        scores = step(last).checkpoint(eager=True)
        change, total = (scores.join(last.withColumnRenamed("score", "old"), "driver_id")
                         .agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first())
    return scores.select("driver_id", (F.col("score") / total).alias("score"))


def driver_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of drivers over 'finished directly behind' edges, with edge weights."""
    shared_dir(spark)
    nodes, edges = finisher_edges(spark, data_dir)
    edges = edges.checkpoint(eager=True)
    scores = pagerank(nodes, edges)
    inw = edges.groupBy(F.col("dst").alias("driver_id")).agg(F.sum("weight").alias("in_weight"))
    outw = edges.groupBy(F.col("src").alias("driver_id")).agg(F.sum("weight").alias("out_weight"))
    return (scores.join(inw, "driver_id", "left").join(outw, "driver_id", "left")
            .select("driver_id", "score", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
                    F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component; a node without edges with its own."""
    found = components.connected_components(edges)
    return (nodes.select(F.col("driver_id").alias("node")).join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the teammate graph (same team, same season).

    Each team-season links its drivers to its smallest driver id (a star), which
    connects the same drivers as linking every pair, with one edge per driver.
    """
    shared_dir(spark)
    res = (results_in_current_races(spark, data_dir, ["driver_id", "constructor_id"])
           .where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
           .select("year", "constructor_id", "driver_id").distinct())
    hub = res.groupBy("year", "constructor_id").agg(F.min("driver_id").alias("hub"))
    edges = (res.join(hub, ["year", "constructor_id"]).where(F.col("driver_id") != F.col("hub"))
             .select(F.col("driver_id").alias("src"), F.col("hub").alias("dst")))
    nodes = res.select("driver_id").distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("driver_id"), F.col("label").alias("component_id"), "component_size"))
