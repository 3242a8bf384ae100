"""Graph algorithms implemented as iterative joins and aggregations over (`src`, `dst`) edges.

Each algorithm runs to convergence. State is materialized between iterations, which truncates the
lineage and limits recomputation after an executor loss to one iteration. No step collects
adjacency lists, so high-degree nodes need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from gatewind.operators.sizing import SizeEstimate, apply_join_hint, measure_size
from gatewind.operators.tallies import union_all
from gatewind.sources.files import ScratchDir

SRC, DST, NODE = "src", "dst", "node"

_STEPS_PER_PASS = 8
_STEP_COLUMNS = [f"step_{number}" for number in range(_STEPS_PER_PASS + 1)]


def find_shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    cost_fn: Callable[[Column], Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum `cost` and, independently, the fewest `legs` to each reachable `node`.

    `sources` has `node`, `cost` and the `group_cols`; each group is a separate graph. `cost_fn`
    maps the cost at `src` to the cost at `dst`, or to null if the edge can't be traversed. It must
    be monotonic: a lower input cost never gives a worse result. Iteration n finds the best paths
    of n hops, expanding only the nodes that improved in the previous iteration (Bellman-Ford).
    `edges` is scanned in every iteration, so materialize it first.
    """
    scratch = ScratchDir(edges.sparkSession).discard_at_exit()
    distances = scratch.materialize(
        sources.withColumns({"legs": lit(0), "improved": lit(True)})
    )
    hops = 0
    while (frontier_size := measure_size(distances.filter("improved"))).rows:
        hops += 1
        frontier = distances.filter("improved").select(
            *group_cols, col(NODE).alias(SRC), "cost"
        )
        expanded = edges.join(
            apply_join_hint(frontier, frontier_size), [*group_cols, SRC]
        ).select(
            *group_cols,
            col(DST).alias(NODE),
            cost_fn(col("cost")).alias("cost"),
            lit(hops).alias("legs"),
        )
        previous = distances.withColumn("known", col("cost"))
        candidates = union_all([previous, expanded.dropna(subset="cost")])
        distances = scratch.materialize(
            candidates.groupBy(*group_cols, NODE).agg(
                F.min("cost").alias("cost"),
                F.min("legs").alias("legs"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    return distances.drop("improved")


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and the component's `size`.

    Edges are undirected. Uses randomised contraction: each iteration merges every node into the
    neighbour with the lowest hash, so any graph, even a long path, takes a logarithmic number of
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    scratch = ScratchDir(edges.sparkSession).discard_at_exit()
    reversed_edge = struct(col(DST).alias(SRC), col(SRC).alias(DST))
    undirected = edges.select(
        *group_cols, inline(array(struct(SRC, DST), reversed_edge))
    )
    active_edges = scratch.materialize(undirected.distinct())
    labels = active_edges.select(
        *group_cols, col(SRC).alias(NODE), col(SRC).alias("label")
    ).distinct()
    initial_size = active_size = measure_size(active_edges)
    seeds = count()
    while active_size.rows:
        seed = next(seeds)
        merge_target = F.min(
            least(_random_order_key(SRC, seed), _random_order_key(DST, seed))
        )[NODE].alias("_into")
        merges = scratch.materialize(
            active_edges.groupBy(*group_cols, col(SRC).alias("_from")).agg(merge_target)
        )
        merges = apply_join_hint(merges, active_size)
        labels = _relabel(labels, "label", merges, group_cols)
        contracted = _relabel(
            _relabel(active_edges, SRC, merges, group_cols), DST, merges, group_cols
        )
        active_edges = scratch.materialize(
            contracted.filter(col(SRC) != col(DST)).distinct()
        )
        active_size = measure_size(active_edges)
    labels = scratch.materialize(labels)
    components = labels.groupBy(*group_cols, "label").agg(
        F.min(NODE).alias("component"), F.count("*").alias("size")
    )
    # Materialize so both sides are shuffled, which lets skew join handling split a huge component.
    components = apply_join_hint(scratch.materialize(components), initial_size)
    return labels.join(components, [*group_cols, "label"]).drop("label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` from distinct edges with a positive `weight`.

    Dangling nodes distribute their score uniformly. This only rescales the solution, so the final
    normalisation accounts for it. The L1 error of the scores is less than `tolerance`.

    Power iteration converges slowly on hub-and-spoke graphs, where scores oscillate. To speed it
    up, reduced rank extrapolation is applied every few steps, for as long as it beats the
    guaranteed convergence rate of plain power iteration.
    """
    scratch = ScratchDir(edges.sparkSession).discard_at_exit()
    endpoints = [
        edges.select(col(SRC).alias(NODE), "weight"),
        edges.select(col(DST).alias(NODE)),
    ]
    nodes = scratch.materialize(
        union_all(endpoints).groupBy(NODE).agg(F.sum("weight").alias("outflow"))
    )
    nodes_size = measure_size(nodes)
    transitions = scratch.materialize(
        _build_transitions(edges, nodes, nodes_size, damping)
    )
    scores = nodes.select(NODE, lit(1.0).alias("score"))
    error, extrapolate = float("inf"), True
    while nodes_size.rows:
        iterates = scratch.materialize(_run_power_iterations(transitions, scores))
        total, residual, gram_matrix = _measure_convergence(iterates)
        baseline_error = error * damping**_STEPS_PER_PASS
        error = 2 * damping / (1 - damping) * residual / abs(total)
        if error < tolerance:
            return iterates.select(
                NODE, (col(_STEP_COLUMNS[-1]) / total).alias("score")
            )
        extrapolate = extrapolate and error < baseline_error
        score_expr = (
            _extrapolation_sql(gram_matrix) if extrapolate else _STEP_COLUMNS[-1]
        )
        scores = iterates.selectExpr(NODE, f"{score_expr} AS score")
    return scores


def _random_order_key(node_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key for nodes that is deterministic across tasks and retries."""
    return struct(xxhash64(node_col, lit(seed)), col(node_col).alias(NODE))


def _relabel(
    df: DataFrame, node_col: str, merges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("_from", node_col), [*group_cols, node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("_into", node_col)).drop("_into")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, nodes_size: SizeEstimate, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability (`share`), plus null-share self-loops."""
    out_weights = nodes.withColumnRenamed(NODE, SRC)
    share = col("weight") * damping / col("outflow")
    transitions = edges.join(apply_join_hint(out_weights, nodes_size), SRC).select(
        SRC, DST, share.alias("share")
    )
    return union_all([transitions, out_weights.select(SRC, col(SRC).alias(DST))])


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply `score = 1 + incoming score` repeatedly. Self-loops carry earlier iterates forward.

    The transitions are shuffled only once, and each step's aggregation leaves the scores
    partitioned by the next step's join key.
    """
    state = scores.selectExpr(f"{NODE} AS {SRC}", f"score AS {_STEP_COLUMNS[0]}")
    for i, step_col in enumerate(_STEP_COLUMNS[1:], 1):
        prev_exprs = [
            f"max(if(share IS NULL, {name}, NULL)) AS {name}"
            for name in _STEP_COLUMNS[:i]
        ]
        score_expr = (
            f"1 + sum(coalesce(share, 0) * {_STEP_COLUMNS[i - 1]}) AS {step_col}"
        )
        grouped = transitions.join(state.hint("merge"), SRC).groupBy(
            col(DST).alias(SRC)
        )
        state = grouped.agg(*map(expr, [*prev_exprs, score_expr]))
    return state.withColumnRenamed(SRC, NODE)


def _measure_convergence(iterates: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last iterate's sum, the last delta's L1 norm and the Gram matrix of the deltas."""
    deltas = [f"({curr} - {prev})" for prev, curr in pairwise(_STEP_COLUMNS)]
    inner_products = ", ".join(
        f"sum({left} * {right})" for left in deltas for right in deltas
    )
    total, residual, flat_gram = iterates.selectExpr(
        f"sum({_STEP_COLUMNS[-1]})",
        f"sum(abs({deltas[-1]}))",
        f"array({inner_products})",
    ).first()
    return total, residual, np.reshape(flat_gram, (len(deltas), -1))


def _extrapolation_sql(gram_matrix: np.ndarray) -> str:
    """Return a SQL expression for the weighted mean of the iterates that minimises the residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    regularised = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(
        len(gram_matrix)
    )
    weights = np.linalg.solve(regularised, 1 / norms) / norms
    weights /= weights.sum()
    return " + ".join(
        f"{weight:.17e} * {step}" for weight, step in zip(weights, _STEP_COLUMNS[1:])
    )
