SELECT a.row_index, b.col_index, sum(a.cell_value * b.cell_value) AS cell_value
FROM sparse_cells a
JOIN sparse_cells b ON a.col_index = b.row_index
GROUP BY a.row_index, b.col_index
HAVING sum(a.cell_value * b.cell_value) <> 0
