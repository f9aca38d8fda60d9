WITH split_files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines,
        row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) > 1 AS superseded
    FROM binding_files
), headed AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(lines[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS names
    FROM split_files
)
SELECT file_id, file_name,
    CASE len(lines) WHEN 0 THEN 'no_data' WHEN 1 THEN 'no_rows' ELSE 'missing_columns' END AS reason,
    content,
    CASE WHEN superseded THEN 'superseded'
        WHEN len(lines) > 1 AND list_contains(names, 'protein_id') AND list_has_any(names, ['affinity', 'kd_nm'])
            THEN 'loaded'
        ELSE 'waiting' END AS state,
    CASE WHEN state = 'loaded' THEN len(lines) - 1 ELSE 0 END AS n_loaded
FROM headed
WHERE len(lines) < 2 OR NOT list_has_all(names, ['affinity', 'association_rate', 'batch', 'buffer_conditions',
    'disassociation_rate', 'experiment_date', 'experiment_temp', 'protein_id'])
