"""Row-oriented dense matrices. Spark distributes the rows, and NumPy multiplies them on the executors.

The functions that run in tasks are closures that use only NumPy and Arrow, so executors do not need
this package installed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.operators.skew import get_shuffle_partitions
from tillworks.workspace import stored

# The largest matrix that may be collected or broadcast: 32 MB of doubles.
MAX_LOCAL_CELLS = 4_000_000

# Use one sum expression per column up to this width; beyond it, code generation is too expensive.
_MAX_SEPARATE_SUMS = 96


def elementwise_sum(
    width: int, array_col: str = "cells", factor: str | None = None
) -> Column:
    """Sum arrays of length ``width`` element-wise across rows, optionally weighted by ``factor``."""
    scale_sql = f" * {factor}" if factor else ""
    if width <= _MAX_SEPARATE_SUMS:
        sums = ", ".join(
            f"sum({array_col}[{column}]{scale_sql})" for column in range(width)
        )
        return expr(f"array({sums})").cast("array<double>")
    vectors = array_to_vector(expr(f"transform({array_col}, cell -> cell{scale_sql})"))
    return vector_to_array(Summarizer.sum(vectors))


@dataclass(frozen=True)
class DenseMatrix:
    """A distributed matrix whose ``rows`` each have a unique ``row_index`` and ``width`` ``cells``."""

    rows: DataFrame
    width: int

    @classmethod
    def from_addends(cls, rows: DataFrame, width: int) -> "DenseMatrix":
        """Build a matrix by summing rows that share a ``row_index``."""
        return cls(
            rows.groupBy("row_index").agg(elementwise_sum(width).alias("cells")), width
        )

    @classmethod
    def from_cells(cls, cells: DataFrame, width: int) -> "DenseMatrix":
        """Build a matrix with ``width`` columns from sparse cells with unique coordinates."""
        value_map = map_from_entries(collect_list(struct("col_index", "cell_value")))
        dense_cells = transform(
            sequence(lit(0), lit(width - 1)), lambda i: zeroifnull(col("known")[i])
        )
        rows = cells.groupBy("row_index").agg(value_map.alias("known"))
        return cls(rows.select("row_index", dense_cells.alias("cells")), width)

    def to_cells(self) -> DataFrame:
        """Convert to sparse format, with one row per nonzero cell."""
        cells = self.rows.select(
            "row_index", posexplode("cells").alias("col_index", "cell_value")
        )
        return cells.withColumn("col_index", cells.col_index.cast("bigint")).filter(
            "cell_value != 0"
        )

    def to_columns(self) -> DataFrame:
        """Convert to wide format: ``index``, ``value_0``, ``value_1`` and so on."""
        values = (f"cells[{column}] AS value_{column}" for column in range(self.width))
        return self.rows.selectExpr("row_index AS index", *values)

    def with_zero_rows(self, num_rows: int) -> "DenseMatrix":
        """Return a matrix with rows 0 to ``num_rows - 1``, filling missing rows with zeros."""
        indices = self.rows.sparkSession.range(num_rows).toDF("row_index")
        cells = coalesce("cells", array_repeat(lit(0.0), self.width))
        rows = indices.join(self.rows, "row_index", "left").withColumn("cells", cells)
        return DenseMatrix(rows, self.width)

    def map_rows(
        self, func: Callable[[np.ndarray], np.ndarray], width: int
    ) -> "DenseMatrix":
        """Apply ``func`` to batches of rows, without a shuffle.

        ``func`` must return one row of ``width`` cells per input row.
        """
        input_width = self.width

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = (
                    batch["cells"]
                    .flatten()
                    .to_numpy()
                    .reshape(batch.num_rows, input_width)
                )
                offsets = np.arange(batch.num_rows + 1) * width
                cells = pa.ListArray.from_arrays(offsets, func(block).ravel())
                yield pa.record_batch({"row_index": batch["row_index"], "cells": cells})

        rows = self.rows.mapInArrow(
            map_batches, "row_index bigint, cells array<double>"
        )
        return DenseMatrix(rows, width)


def multiply(left: DenseMatrix, right: DenseMatrix) -> DenseMatrix:
    """Multiply two matrices, treating ``right`` as having ``left.width`` rows.

    Broadcast ``right`` if its shape fits within ``MAX_LOCAL_CELLS``; otherwise multiply in tiles.
    """
    right_rows = right.rows.filter(col("row_index").between(0, left.width - 1))
    if left.width * right.width > MAX_LOCAL_CELLS:
        return multiply_tiled(left, DenseMatrix(right_rows, right.width))
    local_right = np.zeros((left.width, right.width))
    for row in right_rows.collect():
        local_right[row.row_index] = row.cells
    broadcast_right = left.rows.sparkSession.sparkContext.broadcast(local_right)
    return left.map_rows(lambda block: block @ broadcast_right.value, right.width)


def multiply_tiled(
    left: DenseMatrix, right: DenseMatrix, tile_size: int = 512
) -> DenseMatrix:
    """Multiply matrices of any size. Each task holds three square tiles in memory at a time."""
    # A tall, skinny left matrix has few inner tiles to join on, so salt the join key for parallelism.
    num_inner_tiles = math.ceil(left.width / tile_size)
    num_salts = math.ceil(
        get_shuffle_partitions(left.rows.sparkSession) / num_inner_tiles
    )
    left_tiles = _split_into_tiles(left, tile_size).toDF(
        "band", "inner", "left_rows", "left_cells"
    )
    right_tiles = _split_into_tiles(right, tile_size).toDF(
        "inner", "panel", "right_rows", "right_cells"
    )
    tile_pairs = left_tiles.withColumn("stripe", col("band") % num_salts).join(
        right_tiles.withColumn(
            "stripe", explode(sequence(lit(0), lit(num_salts - 1)))
        ).hint("merge"),
        ["inner", "stripe"],
    )

    def sum_tile_products(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def read_padded_tile(
            batch: pa.RecordBatch, side: str, i: int
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = batch[f"{side}_rows"][i].values.to_numpy()
            cells = batch[f"{side}_cells"][i].values.to_numpy().reshape(len(rows), -1)
            tile = np.zeros((tile_size, tile_size))
            tile[rows, : cells.shape[1]] = cells
            return rows, tile

        total = np.zeros((tile_size, tile_size))
        row_mask = np.zeros(tile_size, dtype=bool)
        for batch in batches:
            for i in range(batch.num_rows):
                rows, tile = read_padded_tile(batch, "left", i)
                total += tile @ read_padded_tile(batch, "right", i)[1]
                row_mask[rows] = True
        tile_row, tile_col = (part.as_py() for part in key)
        rows = np.flatnonzero(row_mask)
        yield pa.record_batch(
            {
                "row_index": tile_row * tile_size + rows,
                "panel": [tile_col] * len(rows),
                "cells": [*total[rows]],
            }
        )

    row_slices = tile_pairs.groupBy("band", "panel").applyInArrow(
        sum_tile_products, "row_index bigint, panel bigint, cells array<double>"
    )
    sorted_slices = sort_array(collect_list(struct("panel", "cells")))["cells"]
    cells = F.slice(flatten(sorted_slices), 1, right.width)
    return DenseMatrix(
        row_slices.groupBy("row_index").agg(cells.alias("cells")), right.width
    )


def _split_into_tiles(matrix: DenseMatrix, tile_size: int) -> DataFrame:
    """Return each tile's coordinates, the offsets of the rows it contains, and their flattened cells."""
    tile_columns = sequence(lit(0), lit(math.ceil(matrix.width / tile_size) - 1))
    row_slice = struct(
        (col("row_index") % tile_size).alias("row"),
        F.slice("cells", col("tile_column") * tile_size + 1, tile_size).alias("cells"),
    )
    return (
        matrix.rows.withColumn("tile_column", explode(tile_columns))
        .select(
            expr(f"row_index div {tile_size} AS tile_row"),
            "tile_column",
            row_slice.alias("piece"),
        )
        .groupBy("tile_row", "tile_column")
        .agg(collect_list("piece").alias("pieces"))
        .select("tile_row", "tile_column", "pieces.row", flatten("pieces.cells"))
    )


def gram(matrix: DenseMatrix) -> DataFrame:
    """Compute the Gram matrix ``A.T @ A`` as ``col_a``, ``col_b`` and ``dot_product``.

    Columns are split into panels whose products fit in task memory. For each pair of panels, a task
    reduces its rows to one block of partial sums, so its shuffle output is independent of row count.
    """
    width = matrix.width
    panel_width = max(math.isqrt(MAX_LOCAL_CELLS), 1)
    panels = [
        range(start, min(start + panel_width, width))
        for start in range(0, width, panel_width)
    ]
    rows = matrix.rows.select(
        *(
            F.slice("cells", panel.start + 1, len(panel)).alias(f"from_{panel.start}")
            for panel in panels
        )
    )
    if len(panels) > 1:
        rows = stored(rows, "panels")
    blocks = (
        _panel_products(rows, *pair)
        for pair in combinations_with_replacement(panels, 2)
    )
    # Seed the result with zeros, since an empty matrix has no partitions to emit them.
    zeros = rows.sparkSession.range(
        width * width, numPartitions=len(panels) ** 2 or 1
    ).selectExpr(f"id div {width} AS low", f"id % {width} AS high", "0D AS dot_product")
    return (
        reduce(DataFrame.union, blocks, zeros)
        .filter("low <= high")
        .groupBy("low", "high")
        .agg(F.sum("dot_product").alias("dot_product"))
        .withColumn("col_a", explode(array_distinct(array("low", "high"))))
        .selectExpr("int(col_a)", "int(low + high - col_a) AS col_b", "dot_product")
    )


def _panel_products(rows: DataFrame, left: range, right: range) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(left), len(right)))
        for batch in batches:
            left_block, right_block = (
                cells.flatten().to_numpy().reshape(len(batch), -1)
                for cells in batch.columns
            )
            total += left_block.T @ right_block
        left_indices = np.repeat(left, len(right))
        right_indices = np.tile(right, len(left))
        yield pa.record_batch(
            {"low": left_indices, "high": right_indices, "dot_product": total.ravel()}
        )

    pairs = rows.selectExpr(
        f"from_{left.start} AS first", f"from_{right.start} AS second"
    )
    return pairs.mapInArrow(
        compute_partial_sums, "low bigint, high bigint, dot_product double"
    )


def column_similarities(matrix: DenseMatrix) -> DataFrame:
    """Return the :func:`gram` matrix with ``cosine`` similarity, null if either column is all zeros."""
    norm = F.max(when(col("col_a") == col("col_b"), sqrt("dot_product")))
    norm_product = norm.over(Window.partitionBy("col_a")) * norm.over(
        Window.partitionBy("col_b")
    )
    return gram(matrix).withColumn(
        "cosine", try_divide(col("dot_product"), norm_product)
    )
