-- Every line of every payment file with its unquoted fields, which are null if the quoting is broken.
WITH texts AS (
    SELECT file_id, file_role, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM payment_files
), numbered AS (
    SELECT file_id, file_role, lines[1] AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM texts
)
SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] END AS fields
FROM numbered
