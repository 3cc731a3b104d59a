"""Low-rank approximation of a tall matrix using truncated SVD."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillworks.matrices.dense import MAX_LOCAL_CELLS, DenseMatrix, gram
from tillworks.sources.files import create_local_dataframe


class SVDComponents(NamedTuple):
    """Unit right singular vectors, one per row, and their singular values in descending order."""

    vectors: np.ndarray
    singular_values: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per component, numbered from 1."""
        factor_ids = range(1, len(self.vectors) + 1)
        rows = zip(factor_ids, self.singular_values.tolist(), self.vectors.tolist())
        return create_local_dataframe(
            spark, rows, "factor int, singular_value double, vector array<double>"
        )


def truncated_svd(matrix: DenseMatrix, rank: int) -> SVDComponents:
    """Compute the top ``rank`` components in one pass, as eigenvectors of the small Gram matrix.

    The matrix is neither centred nor scaled. Each vector's largest-magnitude entry is made positive.
    """
    if matrix.width**2 > MAX_LOCAL_CELLS:
        raise ValueError(
            f"the Gram matrix of {matrix.width} columns is too large to be fetched"
        )
    gram_entries = gram(matrix).toArrow()
    gram_matrix = np.zeros((matrix.width, matrix.width))
    gram_matrix[gram_entries["col_a"], gram_entries["col_b"]] = gram_entries[
        "dot_product"
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    eigenvalues = eigenvalues[::-1][:rank]
    vectors = eigenvectors.T[::-1][:rank]
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return SVDComponents(
        vectors * np.sign(largest_entries), np.sqrt(eigenvalues.clip(min=0))
    )


def project(matrix: DenseMatrix, components: SVDComponents) -> DataFrame:
    """Project each row onto the components, returning ``factor_<n>`` columns and the residual norm."""
    vectors = components.vectors
    rank = len(vectors)

    def project_block(block: np.ndarray) -> np.ndarray:
        factors = block @ vectors.T
        return np.column_stack(
            [factors, np.linalg.norm(block - factors @ vectors, axis=1)]
        )

    return matrix.map_rows(project_block, rank + 1).rows.selectExpr(
        "row_index",
        *(f"cells[{i}] AS factor_{i + 1}" for i in range(rank)),
        f"cells[{rank}] AS residual",
    )
