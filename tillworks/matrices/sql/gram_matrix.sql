WITH sums AS (
    SELECT a.col_index AS col_a, b.col_index AS col_b, sum(a.cell_value * b.cell_value) AS dot
    FROM tall_cells a
    JOIN tall_cells b USING (row_index)
    GROUP BY ALL
)
SELECT
    col_a::INT AS col_a,
    col_b::INT AS col_b,
    coalesce(dot, 0) AS dot_product,
    dot / nullif(sqrt(
        max(dot) FILTER (col_a = col_b) OVER (PARTITION BY col_a)
        * max(dot) FILTER (col_a = col_b) OVER (PARTITION BY col_b)
    ), 0) AS cosine
FROM (SELECT range // 32 AS col_a, range % 32 AS col_b FROM range(1024))
LEFT JOIN sums USING (col_a, col_b)
