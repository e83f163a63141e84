WITH lines AS (
    SELECT * FROM ${file_lines} WHERE line != ''
), names AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS name
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT names.*, line_no, if(fields[column_no] IN ('', 'NA', 'NaN'), NULL, fields[column_no]) AS cell
    FROM names LEFT JOIN lines ON lines.file_id = names.file_id AND line_no > 1 AND len(fields) = width
)
SELECT
    file_id, column_no, name AS column_name, count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing,
    CASE
        WHEN n_rows = 0 OR NOT bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'string'
        WHEN n_missing = 0 AND bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        ELSE 'float'
    END AS inferred_type
FROM cells GROUP BY file_id, column_no, name
