WITH right_lines AS MATERIALIZED (
    SELECT string_split(raw_line, ',') AS fields
    FROM matrix_right
    WHERE regexp_full_match(raw_line, '\d{1,9}(,[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){16}')
        AND list_bool_and([isfinite(try_cast(x AS DOUBLE)) FOR x IN string_split(raw_line, ',')])
)
SELECT
    index,
    coalesce(sum(a.cell_value * fields[2]::DOUBLE), 0) AS value_0,
    coalesce(sum(a.cell_value * fields[3]::DOUBLE), 0) AS value_1,
    coalesce(sum(a.cell_value * fields[4]::DOUBLE), 0) AS value_2,
    coalesce(sum(a.cell_value * fields[5]::DOUBLE), 0) AS value_3,
    coalesce(sum(a.cell_value * fields[6]::DOUBLE), 0) AS value_4,
    coalesce(sum(a.cell_value * fields[7]::DOUBLE), 0) AS value_5,
    coalesce(sum(a.cell_value * fields[8]::DOUBLE), 0) AS value_6,
    coalesce(sum(a.cell_value * fields[9]::DOUBLE), 0) AS value_7,
    coalesce(sum(a.cell_value * fields[10]::DOUBLE), 0) AS value_8,
    coalesce(sum(a.cell_value * fields[11]::DOUBLE), 0) AS value_9,
    coalesce(sum(a.cell_value * fields[12]::DOUBLE), 0) AS value_10,
    coalesce(sum(a.cell_value * fields[13]::DOUBLE), 0) AS value_11,
    coalesce(sum(a.cell_value * fields[14]::DOUBLE), 0) AS value_12,
    coalesce(sum(a.cell_value * fields[15]::DOUBLE), 0) AS value_13,
    coalesce(sum(a.cell_value * fields[16]::DOUBLE), 0) AS value_14,
    coalesce(sum(a.cell_value * fields[17]::DOUBLE), 0) AS value_15
FROM (SELECT unnest(generate_series(0, max(row_index))) AS index FROM tall_cells)
LEFT JOIN tall_cells a ON a.row_index = index
LEFT JOIN right_lines ON fields[1]::BIGINT = a.col_index
GROUP BY index
