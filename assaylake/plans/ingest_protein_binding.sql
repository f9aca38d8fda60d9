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
    SELECT file_id, row_no, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS decimal_form,
        nullif(fields[list_position(header, 'protein_id')], '') AS protein_id,
        nullif(fields[list_position(header, 'experiment_date')], '') AS experiment_date,
        nullif(fields[list_position(header, 'association_rate')], '') AS association_rate,
        nullif(fields[list_position(header, 'disassociation_rate')], '') AS disassociation_rate,
        nullif(fields[list_position(header, 'affinity')], '') AS affinity,
        nullif(fields[list_position(header, 'experiment_temp')], '') AS experiment_temp,
        nullif(fields[list_position(header, 'buffer_conditions')], '') AS buffer_conditions,
        nullif(fields[list_position(header, 'batch')], '') AS batch
    FROM data_lines
    WHERE list_has_all(header,
        ['affinity', 'association_rate', 'batch', 'buffer_conditions',
         'disassociation_rate', 'experiment_date', 'experiment_temp', 'protein_id'])
)
SELECT row_number() OVER (ORDER BY file_id, row_no) - 1 AS "index", protein_id, experiment_date,
    CASE WHEN regexp_full_match(association_rate, decimal_form) THEN trim(association_rate)::DOUBLE END AS association_rate,
    CASE WHEN regexp_full_match(disassociation_rate, decimal_form) THEN trim(disassociation_rate)::DOUBLE END AS disassociation_rate,
    CASE WHEN regexp_full_match(affinity, decimal_form) THEN trim(affinity)::DOUBLE END AS affinity,
    CASE WHEN regexp_full_match(experiment_temp, decimal_form) THEN trim(experiment_temp)::DOUBLE END AS experiment_temp,
    buffer_conditions, batch, 1000 AS run_id
FROM texts
