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
    SELECT file_id, header[place] AS column_name, nullif(fields[place], '') AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM data_lines)
    UNION ALL
    SELECT file_id, unnest(lines[1]), NULL FROM split_files
), typed AS (
    SELECT *, regexp_full_match(value, ' *[+-]?\d{1,18} *') AS is_whole,
        regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_numeric
    FROM cells
)
SELECT column_name, count(DISTINCT file_id) AS n_files, count(value) AS n_values,
    count(*) FILTER (NOT is_numeric) AS n_not_numeric,
    count(DISTINCT file_id) FILTER (NOT is_numeric) AS n_files_not_numeric,
    CASE WHEN bool_and(is_whole) THEN 'bigint' WHEN bool_and(is_numeric) THEN 'double' ELSE 'string' END AS inferred_type
FROM typed
GROUP BY column_name
