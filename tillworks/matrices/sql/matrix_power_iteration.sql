WITH RECURSIVE all_indices AS (
    SELECT row_index AS index FROM sparse_cells UNION SELECT col_index FROM sparse_cells
),
vectors AS (
    SELECT 0 AS step, index, 1::DOUBLE AS weight, 0::DOUBLE AS growth FROM all_indices
    UNION ALL
    SELECT step, index, y / nullif(max(y) OVER (), 0), max(y) OVER ()
    FROM (
        SELECT step + 1 AS step, row_index AS index, sum(abs(cell_value) * weight) AS y
        FROM vectors
        JOIN sparse_cells ON col_index = vectors.index
        WHERE vectors.step < 20
        GROUP BY ALL
    )
)
SELECT index, coalesce(weight, 0) AS weight, coalesce(max(growth) OVER (), 0) AS growth
FROM all_indices
LEFT JOIN (SELECT * FROM vectors WHERE step = 20) USING (index)
