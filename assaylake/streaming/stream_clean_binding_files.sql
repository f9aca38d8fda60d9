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
), texts AS (
    SELECT file_id, row_no,
        nullif(fields[list_position(header, 'protein_id')], '') AS protein_id,
        nullif(fields[list_position(header, 'experiment_date')], '') AS experiment_date,
        nullif(fields[list_position(header, 'affinity')], '') AS affinity,
        nullif(fields[list_position(header, 'batch')], '') AS batch
    FROM data_lines
    WHERE list_has_all(header,
        ['affinity', 'association_rate', 'batch', 'buffer_conditions',
         'disassociation_rate', 'experiment_date', 'experiment_temp', 'protein_id'])
)
SELECT * REPLACE (try_cast(affinity AS DOUBLE) AS affinity)
FROM texts
WHERE regexp_full_match(affinity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND try_cast(affinity AS DOUBLE) > 5.0
