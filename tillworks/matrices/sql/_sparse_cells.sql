-- The cells other than 0 of the sparse matrix.
SELECT row_index, col_index, sum(cell_value) AS cell_value
FROM matrix_entries
WHERE row_index IS NOT NULL AND col_index IS NOT NULL AND isfinite(cell_value)
GROUP BY row_index, col_index
HAVING sum(cell_value) <> 0
