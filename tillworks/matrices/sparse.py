"""Multiplication of sparse matrices with skewed rows and columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.matrices.dense import DenseMatrix, elementwise_sum
from tillworks.operators.ranking import desc_with_tie_breaks, top_k
from tillworks.operators.skew import lookup_join, get_shuffle_partitions

# Caps the number of hot indices broadcast. Any index beyond the cap accounts for under 1/100,000
# of the work and is multiplied without tiling.
_MAX_HOT_INDICES = 100_000


def to_cells(entries: DataFrame, tolerance: float = 0) -> DataFrame:
    """Sum raw entries into non-zero cells, skipping null and non-finite entries.

    A sum also counts as zero if its magnitude is at most ``tolerance`` times the sum of its terms'
    magnitudes. This removes floating-point residue such as that of 0.1 + 0.2 - 0.3.
    """
    has_indices = isnotnull("row_index") & isnotnull("col_index")
    return _sum_terms(
        entries.filter(has_indices & (F.abs("cell_value") < float("inf"))), tolerance
    )


def indices(cells: DataFrame) -> DataFrame:
    """Return the distinct row and column indices in a single ``index`` column."""
    return cells.select(
        explode(array("row_index", "col_index")).alias("index")
    ).distinct()


def multiply(left: DataFrame, right: DataFrame, tile_size: int = 300) -> DataFrame:
    """Multiply two sparse matrices, neither of which needs to be small. Each is read twice.

    Inner index k yields one product per pair of cells from column k of ``left`` and row k of
    ``right``. Spark cannot detect this join fan-out from the input size, so hot indices are split on
    both sides into tiles of about ``tile_size`` squared products. Each pair joins in exactly one tile.
    """
    left_cells = left.selectExpr(
        "row_index", "col_index AS k", "cell_value AS left_value"
    )
    right_cells = right.selectExpr(
        "row_index AS k", "col_index", "cell_value AS right_value"
    )
    hot_indices = broadcast(_find_hot_indices(left_cells, right_cells, tile_size))
    tile_keys = ["k", "row_part", "col_part"]

    def assign_tiles(cells: DataFrame, axis: str, other_axis: str) -> DataFrame:
        hashed_part = pmod(xxhash64(f"{axis}_index"), col(f"{axis}_parts"))
        replicated_parts = explode(sequence(lit(0), col(f"{other_axis}_parts") - 1))
        return (
            cells.join(hot_indices, "k", "left")
            .fillna(1, ["row_parts", "col_parts"])
            .withColumn(f"{axis}_part", hashed_part)
            .withColumn(f"{other_axis}_part", replicated_parts)
            .drop("row_parts", "col_parts")
            .repartition(get_shuffle_partitions(cells.sparkSession), *tile_keys)
        )

    pairs = assign_tiles(left_cells, "row", "col").join(
        assign_tiles(right_cells, "col", "row").hint("merge"), tile_keys
    )
    return _sum_terms(
        pairs.withColumn("cell_value", col("left_value") * col("right_value"))
    )


def multiply_dense(cells: DataFrame, matrix: DenseMatrix) -> DenseMatrix:
    """Multiply a sparse matrix, which is read twice, by a dense one of any height.

    The result includes every row present in ``cells``, even if its values are all zero.
    """
    dense_rows = matrix.rows.withColumnRenamed("row_index", "col_index")
    zeros = array_repeat(lit(0.0), matrix.width)
    product_rows = (
        lookup_join(cells, dense_rows, "col_index", "left")
        .withColumn("cells", coalesce("cells", zeros))
        .groupBy("row_index")
        .agg(elementwise_sum(matrix.width, factor="cell_value").alias("cells"))
    )
    return DenseMatrix(product_rows, matrix.width)


def _sum_terms(terms: DataFrame, tolerance: float = 0) -> DataFrame:
    zero_threshold = F.sum(F.abs("cell_value") * tolerance) if tolerance else lit(0)
    sums = terms.groupBy("row_index", "col_index").agg(
        F.sum("cell_value").alias("cell_value"), zero_threshold.alias("residue")
    )
    return sums.filter(F.abs("cell_value") > col("residue")).drop("residue")


def _find_hot_indices(
    left_cells: DataFrame, right_cells: DataFrame, tile_size: int
) -> DataFrame:
    """Return the inner indices whose fan-out exceeds one tile, with the number of splits per side."""
    heights = left_cells.groupBy("k").agg(count("*").cast("double").alias("height"))
    widths = right_cells.groupBy("k").agg(count("*").cast("double").alias("width"))
    fan_out = heights.join(widths, "k").withColumn(
        "products", col("height") * col("width")
    )
    hot_indices = fan_out.filter(col("products") > tile_size**2)

    def count_splits(size_col: str, other_size_col: str) -> Column:
        return ceil(
            col(size_col) * least(other_size_col, lit(tile_size)) / tile_size**2
        )

    return top_k(
        hot_indices, desc_with_tie_breaks("products", "k"), _MAX_HOT_INDICES
    ).select(
        "k",
        count_splits("height", "width").alias("row_parts"),
        count_splits("width", "height").alias("col_parts"),
    )
