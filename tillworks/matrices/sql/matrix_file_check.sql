WITH lines AS (
    SELECT *, string_split(raw_line, ',') AS fields
    FROM (
        SELECT 'left' AS matrix, raw_line FROM matrix_left
        UNION ALL
        SELECT 'right', raw_line FROM matrix_right
    )
),
widths AS (
    SELECT matrix, len(fields) - 1 AS width
    FROM lines
    WHERE raw_line <> ''
    GROUP BY matrix, width
    QUALIFY row_number() OVER (PARTITION BY matrix ORDER BY count(*) DESC, width DESC) = 1
),
good_rows AS (
    SELECT matrix, fields[1]::BIGINT AS row_index, count(*) AS copies
    FROM lines
    JOIN widths USING (matrix)
    WHERE len(fields) = width + 1
        AND regexp_full_match(raw_line, '\d{1,9}(,[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)*')
        AND list_bool_and([isfinite(try_cast(x AS DOUBLE)) FOR x IN fields])
    GROUP BY ALL
),
shapes AS (
    SELECT
        matrix,
        (SELECT count(*) FROM lines WHERE lines.matrix = names.matrix) AS line_count,
        coalesce(sum(copies), 0)::BIGINT AS good_lines,
        coalesce(max(row_index) + 1, 0) AS row_count,
        coalesce(max(width), 0)::INT AS col_count,
        count(*) FILTER (copies > 1) AS repeated_rows,
        row_count - count(row_index) AS absent_rows
    FROM (SELECT unnest(['left', 'right']) AS matrix) names
    LEFT JOIN widths USING (matrix)
    LEFT JOIN good_rows USING (matrix)
    GROUP BY names.matrix
)
SELECT
    matrix,
    line_count,
    line_count - good_lines AS bad_lines,
    row_count,
    col_count,
    repeated_rows,
    absent_rows,
    (SELECT col_count FROM shapes WHERE matrix = 'left')
        = (SELECT row_count FROM shapes WHERE matrix = 'right') AS shapes_fit
FROM shapes
