"""PageRank of a weighted directed graph, computed by iterative joins and aggregations.

With uniform teleportation, including from dangling nodes, the scores are proportional to the solution of
x = 1 + damping * P'x. It is solved by pushing residual mass: every node starts with one unit, accumulates what it
receives and propagates the damped amount. A skewed join on a hub's outgoing edges can be split, and a hub's
incoming mass is aggregated map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, when

from footfall.operators.joins import join_lookup, union_by_name
from footfall.sources.scratch import RollingCheckpoint, checkpoint_rows

_STEPS_PER_CHECKPOINT = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the ``score`` of every ``node`` from distinct ``(source, target, weight)`` edges. Scores sum to 1.

    Iterates until the L1 error of the scores is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    transitions = checkpoint_rows(
        _build_transition_edges(checkpoint_rows(edges), damping)
    )
    rank_mass = transitions.filter("stays").select(
        "source", lit(0.0).alias("kept"), lit(1.0).alias("pending")
    )
    checkpoint = RollingCheckpoint()
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            rank_mass = _propagate_rank_mass(rank_mass, transitions)
        rank_mass = checkpoint(rank_mass)
        total_mass, residual_norm, mean_residual = rank_mass.select(
            F.sum("kept"), F.sum(F.abs("pending")), avg("pending")
        ).first()
        if (
            not residual_norm
            or 2 * residual_norm / (1 - damping) < tolerance * total_mass
        ):
            return rank_mass.select(
                col("source").alias("node"),
                (col("kept") / lit(total_mass)).alias("score"),
            )
        # Subtracting a constant from every residual only rescales x, and lets residuals cancel rather than just decay.
        rank_mass = rank_mass.withColumn("pending", col("pending") - mean_residual)


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped ``share`` of its source's mass, and add a self-loop per node, flagged ``stays``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = damping * col("weight") / col("total")
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    return union_by_name(
        join_lookup(edges, out_weights, ["source"]).select(
            "source", "target", share.alias("share")
        ),
        nodes.withColumns(
            {"target": col("source"), "share": lit(0.0), "stays": lit(True)}
        ),
    )


def _propagate_rank_mass(rank_mass: DataFrame, transitions: DataFrame) -> DataFrame:
    accumulated_mass = F.sum(when(col("stays"), col("kept") + col("pending")))
    return (
        join_lookup(transitions, rank_mass, ["source"])
        .groupBy(col("target").alias("source"))
        .agg(
            accumulated_mass.alias("kept"),
            F.sum(col("pending") * col("share")).alias("pending"),
        )
    )
