-- Every cell in the good rows of the tall matrix.
SELECT fields[1]::BIGINT AS row_index, col_index, sum(fields[col_index + 2]::DOUBLE) AS cell_value
FROM (
    SELECT string_split(raw_line, ',') AS fields, unnest(range(32)) AS col_index
    FROM matrix_left
    WHERE regexp_full_match(raw_line, '\d{1,9}(,[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){32}')
        AND list_bool_and([isfinite(try_cast(x AS DOUBLE)) FOR x IN string_split(raw_line, ',')])
)
GROUP BY ALL
