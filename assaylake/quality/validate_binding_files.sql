WITH split_files AS (
    SELECT file_id, [
        [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''
    ] AS lines
    FROM binding_files
), checked AS (
    SELECT file_id, len(lines) AS n_lines, [name FOR name IN
        ['affinity', 'association_rate', 'batch', 'buffer_conditions',
         'disassociation_rate', 'experiment_date', 'experiment_temp', 'protein_id']
        IF NOT list_contains(coalesce(lines[1], []), name)] AS missing
    FROM split_files
)
SELECT file_id,
    CASE WHEN n_lines = 0 THEN 'no_data' WHEN n_lines = 1 THEN 'no_rows'
        WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    greatest(n_lines - 1, 0) AS n_rows, coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM checked
