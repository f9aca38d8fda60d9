WITH split_files AS (
    SELECT file_id, [
        [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''
    ] AS lines
    FROM binding_files
), data_lines AS (
    SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) - 1 AS row_no
    FROM split_files
), cells AS (
    SELECT *, generate_subscripts(header, 1) AS place FROM data_lines
)
SELECT file_id, row_no, (place - 1)::INTEGER AS column_no, header[place] AS column_name, nullif(fields[place], '') AS value
FROM cells
