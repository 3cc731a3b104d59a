SELECT row_index, list(cell_value ORDER BY j) AS cells
FROM (
    SELECT a.row_index, a.j, coalesce(sum(a.cell_value * b.cell_value), 0) AS cell_value
    FROM (SELECT *, unnest(range(32)) AS j FROM sparse_cells) a
    LEFT JOIN tall_cells b ON b.row_index = a.col_index AND b.col_index = a.j
    GROUP BY a.row_index, a.j
)
GROUP BY row_index
