"""Join-based PageRank and connected components, checkpointed every few iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from farelake.storage.scratch import Materializer, materialize, scratch_space

_ITERATIONS_PER_CHECKPOINT = 6
_JUMPS_PER_CHECKPOINT = 3


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`.

    `nodes_df` holds distinct `node` values, and `edges_df` holds the `source`, `target` and
    `weight` of the edges between them. Both inputs are read repeatedly.

    Scores of dangling nodes are redistributed uniformly, so scores sum to 1. Iteration stops when
    the L1 norm of the change in scores is below `tolerance`.
    """
    node_count = nodes_df.count()
    score = col("score")
    if node_count == 0:
        return nodes_df.select("node", lit(0.0).alias("score"))
    with scratch_space(nodes_df.sparkSession) as materializer:
        out_weights_df = edges_df.groupBy("source").agg(
            F.sum("weight").alias("outflow")
        )
        transition_weight = (damping * col("weight") / col("outflow")).alias("share")
        transitions_df = materializer(
            edges_df.join(out_weights_df, "source").select(
                "source", "target", transition_weight
            )
        )

        def propagate_scores(scores_df: DataFrame, base_score: float) -> DataFrame:
            contributions_df = transitions_df.join(
                scores_df.withColumnRenamed("node", "source"), "source"
            )
            contributions_df = contributions_df.select("target", score * col("share"))
            incoming_df = nodes_df.select("node", lit(base_score).alias("score")).union(
                contributions_df
            )
            return incoming_df.groupBy("node").agg(F.sum(score).alias("score"))

        scores_df = nodes_df.select("node", lit(1.0).alias("score"))
        while True:
            # Score not propagated along edges is redistributed uniformly as a base score, which
            # stays fixed until the next checkpoint.
            propagated_df = propagate_scores(scores_df, 0.0).withColumnRenamed(
                "score", "passed"
            )
            state_df = materializer(scores_df.join(propagated_df, "node"))
            total_score, total_propagated = state_df.agg(
                F.sum(score), F.sum("passed")
            ).first()
            base_score = (1 - total_propagated / total_score) / node_count
            next_score = col("passed") / total_score + base_score
            scores_df = state_df.select("node", next_score.alias("score"))
            if (
                state_df.agg(F.sum(F.abs(next_score - score / total_score))).first()[0]
                < tolerance
            ):
                return materialize(scores_df)
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                scores_df = propagate_scores(scores_df, base_score)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges (`a`, `b`).

    Nodes that are their own root are omitted.
    """
    with scratch_space(edges_df.sparkSession) as materializer:
        return materialize(
            _find_roots(materializer(_normalize_edges(edges_df)), materializer)
        )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_roots(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    # Make each node's smallest neighbour its parent, flatten the trees by pointer jumping, then
    # recurse on the contracted graph of their roots.
    parents_df = materializer(
        edges_df.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
    )
    while (
        not parents_df.select(col("root").alias("node"))
        .join(parents_df, "node", "semi")
        .isEmpty()
    ):
        ancestors_df = parents_df
        for _ in range(_JUMPS_PER_CHECKPOINT):
            ancestors_df = _replace_with_roots(ancestors_df, "root", parents_df)
        parents_df = materializer(ancestors_df)
    contracted_edges_df = materializer(
        _normalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges_df, "a", parents_df), "b", parents_df
            )
        )
    )
    if contracted_edges_df.isEmpty():
        return parents_df
    roots_df = materializer(_find_roots(contracted_edges_df, materializer))
    return roots_df.unionByName(_replace_with_roots(parents_df, "root", roots_df))


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    lookup_df = roots_df.select(col("node").alias(column), col("root").alias("_root"))
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")
