"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one iteration. Each intermediate table is deleted once the next is written.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.skew import (
    KeyProfile,
    joined_repeatedly,
    skew_safe_join,
    with_group_totals,
)
from tillstar.session import materialize, release_materialized

STEPS_PER_PASS = 10
_STEP_COLUMNS = [f"after_{step}" for step in range(STEPS_PER_PASS + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``.

    The smallest nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which halve a chain's length in
    each iteration.
    """
    star_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    star_edges = materialize(
        star_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not (
        unconverged_nodes := materialize(_find_unconverged_nodes(star_edges))
    ).isEmpty():
        profile = KeyProfile(star_edges, expected=[["high"], ["low"]])
        previous_edges = star_edges
        star_edges = materialize(
            _small_star(_large_star(star_edges, unconverged_nodes, profile), profile)
        )
        release_materialized(previous_edges, unconverged_nodes)
    release_materialized(unconverged_nodes)
    return star_edges.toDF("node", "component")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have degree > 1 and a smaller neighbour, with their smallest neighbour as ``least``.

    The result is empty once every component has converged to a star.
    """
    adjacency = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    node_stats = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.count("*").alias("degree")
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).drop("degree")


def _large_star(
    edges: DataFrame, unconverged_nodes: DataFrame, profile: KeyProfile
) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood.

    Using a join allows the edges of a high-degree node to be split across tasks.
    """
    joined_df = skew_safe_join(
        edges, unconverged_nodes.toDF("low", "least"), ["low"], "left", profile
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, profile: KeyProfile) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(
        edges, ["high"], {"least": F.min("low")}, profile
    )
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        relinked_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` to within a relative error of ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight``. Dangling nodes teleport uniformly, which only scales
    the scores, so the loop solves ``x = 1 + A x`` and normalises at the end. If no node's residual
    ``1 + A x - x`` exceeds r, every ``x`` has a relative error of at most r, giving a provable stopping criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges_with_totals = with_group_totals(
        edges, ["source"], {"outgoing": F.sum("weight")}
    )
    transition_weight = damping * F.col("weight") / F.col("outgoing")
    transitions = materialize(
        edges_with_totals.select(
            F.col("source").alias("node"), "target", transition_weight.alias("flow")
        )
    )

    state = nodes.select(
        "node", F.lit(0.0).alias("score"), F.lit(1.0).alias("residual")
    )
    previous_dfs = []
    with joined_repeatedly(transitions, ["node"]) as join_transitions:
        while True:
            propagated_df = _propagate_residuals(state, join_transitions)
            release_materialized(*previous_dfs)
            (state, total_score, max_residual), previous_dfs = _apply_gmres_correction(
                propagated_df
            ), [propagated_df]
            if max_residual <= tolerance / 2.5:
                break
    release_materialized(transitions)
    return state.select("node", (F.col("score") / total_score).alias("score"))


def _propagate_residuals(
    state: DataFrame, join_transitions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate residuals along the edges. ``after_<k>`` is the residual reaching a node in exactly k steps."""
    step_dfs = [state.select("node", F.col("residual").alias("amount"))]
    propagated_df = state.withColumnRenamed("residual", _STEP_COLUMNS[0])
    for name in _STEP_COLUMNS[1:]:
        messages_by_target = join_transitions(step_dfs[-1]).groupBy(
            F.col("target").alias("node")
        )
        step_dfs.append(
            materialize(
                messages_by_target.agg(
                    F.sum(F.col("flow") * F.col("amount")).alias("amount")
                )
            )
        )
        propagated_df = propagated_df.unionByName(
            step_dfs[-1].toDF("node", name), allowMissingColumns=True
        )
    propagated_df = materialize(
        propagated_df.groupBy("node").agg(
            *[sum_or_zero(name).alias(name) for name in ("score", *_STEP_COLUMNS)]
        )
    )
    release_materialized(*step_dfs[1:])
    return propagated_df


def _apply_gmres_correction(propagated_df: DataFrame) -> tuple[DataFrame, float, float]:
    """Add a weighted sum of the steps to the scores. Return the new state, total score and maximum residual.

    Least-squares weights (restarted GMRES; Saad and Schultz, 1986) roughly halve the number of steps. Unit weights
    give plain fixed-point iteration, which always converges, and are used whenever their L1 residual is smaller.
    """
    size = len(_STEP_COLUMNS)
    dot_products = ", ".join(
        f"coalesce(sum({left} * {right}), 0)"
        for left in _STEP_COLUMNS
        for right in _STEP_COLUMNS
    )
    gram = np.reshape(
        propagated_df.selectExpr(f"array({dot_products})").first()[0], (size, size)
    )
    hessenberg = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    gmres_weights = np.linalg.lstsq(
        hessenberg.T @ gram @ hessenberg, hessenberg.T @ gram[0], rcond=None
    )[0]

    def combine_steps(weights: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{weight:.17e} * {name}"
                for weight, name in zip(weights, _STEP_COLUMNS)
            )
        )

    candidates = [
        (
            F.col("score") + combine_steps(weights),
            F.col(_STEP_COLUMNS[0]) - combine_steps(hessenberg @ weights),
        )
        for weights in (gmres_weights, np.ones(size - 1))
    ]
    metrics = [
        F.struct(F.sum(F.abs(residual)), F.sum(score), F.max(F.abs(residual)))
        for score, residual in candidates
    ]
    (score, residual), (_, total_score, max_residual) = min(
        zip(candidates, propagated_df.agg(*metrics).first()), key=lambda x: x[1][0] or 0
    )
    return (
        propagated_df.select("node", score.alias("score"), residual.alias("residual")),
        total_score or 1.0,
        max_residual or 0.0,
    )
