"""Iterative sparse matrix-vector multiplication. Vectors have ``index`` and ``weight`` columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, try_divide, zeroifnull

from tillworks.matrices.sparse import indices
from tillworks.operators.skew import laid_out
from tillworks.workspace import checkpoint

# Number of multiplications chained into a single query plan between checkpoints.
_STEPS_PER_CHECKPOINT = 5

# If cell values differ by more than this factor, consecutive unnormalised steps could underflow.
_MAX_DYNAMIC_RANGE = 1e30

# Limit on entries broadcast through the driver across all steps: 16 MB of indices and weights.
MAX_BROADCAST_WEIGHTS = 1_000_000


@contextmanager
def multiplier(
    cells: DataFrame, steps: int = _STEPS_PER_CHECKPOINT
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Partition a matrix once and yield ``multiply(vector, num_steps)``, which checkpoints its result.

    The matrix is cached with its hot keys salted and is never reshuffled. If the vector is small enough
    to broadcast for all ``steps`` the caller may run, the matrix is partitioned by row. Otherwise it is
    partitioned by column, and each step shuffles the vector and partial sums without collecting weights
    to the driver. A vector may only contain indices of the matrix; missing weights are zero.
    """
    can_broadcast = indices(cells).count() * steps <= MAX_BROADCAST_WEIGHTS
    with laid_out(cells, "row_index" if can_broadcast else "col_index") as matrix:

        def join_weights(vector: DataFrame) -> DataFrame:
            weights = vector.selectExpr("index AS col_index", "weight")
            if can_broadcast:
                return matrix.rows.join(broadcast(weights), "col_index")
            return matrix.join(weights)

        def multiply(vector: DataFrame, num_steps: int) -> DataFrame:
            for _ in range(num_steps):
                grouped = join_weights(vector).groupBy(col("row_index").alias("index"))
                vector = grouped.agg(expr("sum(cell_value * weight) AS weight"))
            return checkpoint(vector)

        yield multiply


def power_iteration(cells: DataFrame, steps: int = 20) -> DataFrame:
    """Run ``steps`` power iterations on the absolute cell values, starting from a vector of ones.

    ``weight`` is the result, normalised to a maximum of 1. ``growth`` is the factor by which the last
    step scaled that maximum; it approaches the dominant eigenvalue. Scaling commutes with
    multiplication, so the vector is only normalised at checkpoints and around the last step.
    """
    cells = checkpoint(cells.withColumn("cell_value", F.abs("cell_value")))
    min_value, max_value = (
        cells.agg(F.min("cell_value"), F.max("cell_value")).fillna(1.0).first()
    )
    interval = (
        _STEPS_PER_CHECKPOINT if max_value / min_value < _MAX_DYNAMIC_RANGE else 1
    )
    step_counts = [
        min(interval, steps - 1 - start) for start in range(0, steps - 1, interval)
    ] + [1]

    vector = indices(cells).withColumn("weight", lit(1.0))
    with multiplier(
        cells.withColumn("cell_value", col("cell_value") / max_value), steps
    ) as multiply:
        for num_steps in step_counts:
            vector = multiply(vector, num_steps)
            max_weight = vector.agg(F.max("weight")).first()[0] or 0.0
            vector = vector.withColumn("weight", col("weight") / (max_weight or 1.0))
    return (
        indices(cells)
        .join(vector, "index", "left")
        .select(
            "index",
            zeroifnull("weight").alias("weight"),
            lit(max_weight * max_value).alias("growth"),
        )
    )


def steady_state(
    transition_matrix: DataFrame,
    initial_vector: DataFrame,
    tolerance: float = 1e-8,
    max_steps: int = 500,
) -> DataFrame:
    """Iterate a Markov chain to convergence, given column-to-row transition probabilities.

    The chain has converged when every weight's relative change between checkpoints is below ``tolerance``.
    """
    vector = initial_vector
    with multiplier(transition_matrix, max_steps) as multiply:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            previous, vector = vector, multiply(vector, _STEPS_PER_CHECKPOINT)
            if _max_relative_change(vector, previous) < tolerance:
                return vector
    raise RuntimeError(f"the chain has not settled after {max_steps} steps")


def _max_relative_change(current: DataFrame, previous: DataFrame) -> float:
    signed_weights = current.unionByName(previous.withColumn("weight", -col("weight")))
    change = try_divide(F.abs(F.sum("weight")), F.max(F.abs("weight")))
    return (
        signed_weights.groupBy("index")
        .agg(change.alias("change"))
        .agg(F.max("change"))
        .first()[0]
        or 0.0
    )
