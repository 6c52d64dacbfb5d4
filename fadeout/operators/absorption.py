"""Distributed solver for the probability that a Markov chain reaches a goal state before terminating.

The absorption probabilities solve x = Px, using block Jacobi iteration. States are sorted by transition count
and split into blocks. In each sweep, a task solves one block exactly with all other states held fixed.
Anderson mixing speeds up convergence across blocks; only the few sums it needs are collected to the driver.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, struct

from fadeout.operators.skew import salted_join, with_position
from fadeout.runtime import WorkingTables, materialize

BLOCK_STATES = 1024
MIXING_HISTORY_SIZE = 6
MAX_SWEEPS = 500
TOLERANCE = 1e-13


def absorption_probabilities(
    transitions: DataFrame,
    goal_state: str,
    block_states: int = BLOCK_STATES,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return each ``state`` with its ``n_moves`` and its probability (``chance``) of reaching ``goal_state``.

    ``transitions`` has one row per (``state``, ``next``) pair with its count in ``n_moves``. A null ``next`` is
    terminal and must be reachable from every state. Raises ``ArithmeticError`` if the solver does not converge.
    """
    states, cross_block_edges = _in_blocks(
        materialize(transitions, "moves"), goal_state, block_states
    )
    in_degrees = cross_block_edges.groupBy("next").agg(count("*").alias("n_rows"))
    states = states.selectExpr(
        "*", "0D AS chance", "array_repeat(struct(0D AS value, 0D AS step), 0) AS past"
    )
    with WorkingTables() as working_tables:
        for sweep in range(max_sweeps):
            states = materialize(
                _sweep(states, cross_block_edges, in_degrees), "chances"
            )
            working_tables.keep_only(states)

            lags = range(min(sweep + 1, MIXING_HISTORY_SIZE))
            gram_exprs = (
                f"sum(past[{i}].step * past[{j}].step)" for i, j in product(lags, lags)
            )
            max_residual, *gram = states.selectExpr(
                "nvl(max(abs(past[0].step)), 0)", *gram_exprs
            ).first()
            if max_residual <= TOLERANCE:
                probability_sql = (
                    "least(greatest(round(past[0].value, 15), 0D), 1D) AS chance"
                )
                return states.selectExpr("state", "n_moves", probability_sql)
            weights = _mixing_weights(np.reshape(gram, (len(lags), -1)))
            states = states.withColumn(
                "chance", sum(col("past")[lag].value * weights[lag] for lag in lags)
            )
        raise ArithmeticError(f"the chances did not converge in {max_sweeps} sweeps")


def _sweep(
    states: DataFrame, cross_block_edges: DataFrame, in_degrees: DataFrame
) -> DataFrame:
    """Solve each block with the ``chance`` of all other states held fixed, and prepend the result to ``past``."""
    contributions = (
        salted_join(
            cross_block_edges,
            states.selectExpr("no AS next", "chance"),
            "next",
            sizes=in_degrees,
        )
        .groupBy("no")
        .agg(expr("sum(share * chance) AS given"))
    )
    blocks = states.join(contributions, "no", "left").withColumn(
        "given", expr("nvl(given, double(is_goal))")
    )
    solved = blocks.groupBy("block").applyInArrow(
        _make_block_solver(), blocks.withColumn("value", col("given")).schema
    )
    history_sql = f"slice(array_prepend(past, struct(value, value - chance AS step)), 1, {MIXING_HISTORY_SIZE}) AS past"
    return solved.selectExpr(*states.drop("chance", "past").columns, history_sql)


def _in_blocks(
    transitions: DataFrame, goal_state: str, block_states: int
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed states with their within-block edges in ``inside``, and the cross-block edges."""
    totals = transitions.groupBy("state").agg(F.sum("n_moves").alias("total"))
    indexed = with_position(totals, [desc("total"), "state"]).selectExpr(
        "state", "total", "position AS no"
    )
    indexed = materialize(indexed, "states")
    edges = (
        transitions.filter(col("state") != goal_state)
        .join(indexed, "state")
        .join(indexed.selectExpr("state AS next", "no AS next_no"), "next")
        .selectExpr("no", "next_no AS next", "n_moves / total AS share")
    )
    edges = materialize(edges, "shares")
    same_block = expr(f"no div {block_states} = next div {block_states}")
    block_edges = (
        edges.filter(same_block)
        .groupBy("no")
        .agg(collect_list(struct("no", "next", "share")).alias("inside"))
    )
    states = indexed.withColumnRenamed("total", "n_moves").join(
        block_edges, "no", "left"
    )
    derived_columns = {
        "block": expr(f"no div {block_states}"),
        "is_goal": col("state") == goal_state,
    }
    return states.withColumns(derived_columns), edges.filter(~same_block)


def _make_block_solver():
    """Return the block solver as a closure, so Spark pickles it by value and executors don't need this package."""

    def solve_block(block: pa.Table) -> pa.Table:
        state_ids = block["no"].to_numpy()
        edges = block["inside"].combine_chunks().flatten()
        source, target, probability = (column.to_numpy() for column in edges.flatten())
        coefficients = np.eye(len(state_ids))
        offset = state_ids.min()
        coefficients[source - offset, target - offset] -= probability
        solution = np.linalg.solve(
            coefficients, block["given"].to_numpy()[state_ids.argsort()]
        )
        return block.append_column("value", pa.array(solution[state_ids - offset]))

    return solve_block


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Compute the Anderson mixing weights, which sum to 1 and minimise the norm of the combined residual."""
    scale = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-12 * np.eye(len(gram)), 1 / scale
        )
        / scale
    )
    return (weights / weights.sum()).tolist()
