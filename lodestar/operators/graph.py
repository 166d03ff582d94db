"""Connected components of an undirected graph by iterated minimum-label propagation.

Each round every vertex takes the smallest label among itself and its neighbours, then jumps to
the label of its label (pointer jumping), which shortens long chains quickly. Rounds repeat until
no label changes; each round's labels are written to the shared folder and read again, so a lost
executor recomputes one round, not the whole history.

Scale notes: label propagation joins edges with labels on the vertex, an equi-join whose hot
vertices (hubs) AQE's skew-join handling splits; the per-vertex minimum aggregates partially
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import shared_root, stored


#: Rounds of passing on influence between two checkpoints.
ROUNDS_PER_CHECKPOINT = 4


class NoConvergence(RuntimeError):
    pass


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between distinct vertices, each pair once."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return both.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id", max_rounds: int = 100) -> DataFrame:
    """(id, component): component is the smallest vertex id in the vertex's component.

    ``vertices`` holds ``id_col``; ``edges`` holds (src, dst). Vertices without edges are their own
    component. Raises ``NoConvergence`` after ``max_rounds`` rounds.
    """
    adj = stored(undirected_edges(edges), "edges")
    ids = vertices.select(F.col(id_col).alias("v")).union(adj.select(F.col("a").alias("v"))).distinct()
    labels = stored(ids.select("v", F.col("v").alias("label")), "labels")
    for _ in range(max_rounds):
        offers = adj.join(labels.withColumnRenamed("v", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        stepped = (labels.join(offers.withColumnRenamed("a", "v"), "v", "left")
                   .select("v", F.least("label", F.coalesce("offer", "label")).alias("label")))
        parent = stepped.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("v", F.least("label", F.coalesce("grand", "label")).alias("label")))
        new = stored(jumped, "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels.select(F.col("v").alias(id_col), F.col("label").alias("component"))
    raise NoConvergence(f"labels still changing after {max_rounds} rounds")


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = 200) -> DataFrame:
    """(id, influence) of every vertex with an edge (src, dst) to it; any other has ``1 - damping``.

    influence(v) = 1 - damping + damping * the sum of influence(u) / out(u) over the edges (u, v). Repeated
    edges count once and self links not at all. Rounds end when no value changes by more than ``tolerance`` of
    itself, which leaves an error of up to damping / (1 - damping) times that. Raises ``NoConvergence``.
    """
    shared_root(edges.sparkSession)
    base = 1 - damping
    links = edges.select("src", "dst").where("src <> dst").distinct()
    out = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = links.join(out, "src").checkpoint()
    values = shares.select(F.col("dst").alias("id")).distinct().withColumn("influence", F.lit(1.0))
    for _ in range(0, max_rounds, ROUNDS_PER_CHECKPOINT):
        for _ in range(ROUNDS_PER_CHECKPOINT):
            before = values
            given = shares.join(before.withColumnRenamed("id", "src"), "src", "left")
            values = given.groupBy(F.col("dst").alias("id")).agg(
                (F.lit(base) + F.sum(F.coalesce("influence", F.lit(base)) * F.col("share"))).alias("influence"))
        change = F.abs(F.col("influence") - F.col("old")) / F.col("influence")
        values = values.join(before.withColumnRenamed("influence", "old"), "id").select(
            "id", "influence", change.alias("change")).checkpoint()
        largest = values.agg(F.max("change")).first()[0]
        values = values.drop("change")
        if (largest or 0.0) <= tolerance:
            return values
    raise NoConvergence(f"influence still changing after {max_rounds} rounds")
