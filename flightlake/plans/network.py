"""The route network as a graph: PageRank, connected components, hop distance.

Nodes are airport codes, edges come from clean flight rows. Every
algorithm is an iteration of joins and aggregations over the edge list;
the per-node table (one row per code) is broadcast into the edge join once
its size is checked, and every iteration writes its result through
``checkpoint()`` to the session's checkpoint folder, which cuts the lineage
so plans stay small and a lost executor only redoes one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.cleaning import clean_flights
from flightlake.session import checkpoint_root


# Airports a node table may hold and still be broadcast: some tens of megabytes.
BROADCAST_NODES = 1_000_000


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` (codes differing) with distinct flights as weight."""
    rows = clean_flights(flights).filter(
        F.col("origin_airport_iata") != F.col("destination_airport_iata"))
    return rows.groupBy(F.col("origin_airport_iata").alias("src"),
                        F.col("destination_airport_iata").alias("dst")).agg(
        F.countDistinct("flight_id").alias("weight"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(
        edges.select(F.col("dst").alias("node"))).distinct()


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_NODES else df


def pagerank(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank of airports; ranks sum to 1.

    Each node passes ``damping`` of its rank along its out-edges in
    proportion to weight; nodes without out-edges spread theirs over all
    nodes; every node also receives ``(1 - damping) / n``. Iterates until
    the L1 change of one step is below ``tolerance`` (checked every
    ``check_every`` steps); each step shrinks it by ``damping`` at least.
    """
    checkpoint_root(flights.sparkSession)
    edges = route_edges(flights).checkpoint()
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport_iata"), F.lit(0.0).alias("pagerank")).limit(0)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
                   .checkpoint())
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).join(has_out, "node", "left") \
        .withColumn("_has_out", F.coalesce("_has_out", F.lit(False))).checkpoint()

    for step in count(1):
        dangling = ranks.filter(~F.col("_has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (transitions.join(_small(ranks.select(F.col("node").alias("src"), "rank"), n), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        updated = (ranks.join(contrib, "node", "left")
                   .withColumn("_new", F.lit((1.0 - damping) / n)
                               + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))))
        new_ranks = updated.select("node", F.col("_new").alias("rank"), "_has_out",
                                   F.abs(F.col("_new") - F.col("rank")).alias("_delta")).checkpoint()
        ranks = new_ranks.drop("_delta")
        if step % check_every == 0 and new_ranks.agg(F.sum("_delta")).first()[0] < tolerance:
            break
    return ranks.select(F.col("node").alias("airport_iata"), F.col("rank").alias("pagerank"))


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport with the smallest code of its undirected connected component.

    Labels start as the node itself and take the least label among the node
    and its neighbours until no label changes; the number of rounds is the
    component diameter, not the number of nodes.
    """
    checkpoint_root(flights.sparkSession)
    directed = route_edges(flights).select("src", "dst")
    edges = directed.union(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct().checkpoint()
    labels = _nodes(edges).withColumn("component", F.col("node")).checkpoint()
    n = labels.count()
    while True:
        offers = (edges.join(_small(labels.select(F.col("node").alias("src"), "component"), n), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("_offer")))
        updated = labels.join(offers, "node", "left").select(
            "node", F.least("component", F.coalesce("_offer", "component")).alias("_new"),
            "component").checkpoint()
        changed = updated.filter(F.col("_new") != F.col("component")).isEmpty()
        labels = updated.select("node", F.col("_new").alias("component"))
        if changed:
            break
    return labels.select(F.col("node").alias("airport_iata"), "component")


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin code with most distinct flights among clean rows, ties by smallest code."""
    counts = clean_flights(flights).groupBy("origin_airport_iata").agg(
        F.countDistinct("flight_id").alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("origin_airport_iata").asc()).first()
    return None if best is None else best["origin_airport_iata"]


def hop_distance(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Fewest directed route hops from ``hub`` (default: the busiest origin) to each reachable code.

    Breadth-first: each round joins the frontier to the edges and keeps codes
    not reached before; it stops when the frontier is empty.
    """
    if hub is None:
        hub = busiest_origin(flights)
    checkpoint_root(flights.sparkSession)
    edges = route_edges(flights).select("src", "dst").checkpoint()
    spark = flights.sparkSession
    reached = spark.createDataFrame([(hub, 0)], "airport_iata string, hops int")
    if hub is None:
        return reached.limit(0)
    frontier = reached.select(F.col("airport_iata").alias("src"))
    for hops in count(1):
        step = (edges.join(frontier, "src").select(F.col("dst").alias("airport_iata")).distinct()
                .join(reached, "airport_iata", "left_anti").checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("hops", F.lit(hops))).checkpoint()
        frontier = step.select(F.col("airport_iata").alias("src"))
    return reached
