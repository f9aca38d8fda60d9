WITH csv_lines AS (
    SELECT delivered_at, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM binding_files
), csv_headers AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(lines[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS header
    FROM csv_lines
), documents AS (
    SELECT delivered_at, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM protein_files
), listed AS (
    SELECT *, CASE WHEN json_type(document, '$.proteins') = 'ARRAY'
        THEN json_extract(document, '$.proteins[*]') ELSE [] END AS records
    FROM documents
), verdicts AS (
    SELECT 'binding_files' AS source, delivered_at, greatest(len(lines) - 1, 0) AS n_records,
        CASE WHEN len(lines) = 0 THEN 'no_data' WHEN len(lines) = 1 THEN 'no_rows'
            WHEN list_has_all(header, ['protein_id', 'experiment_date', 'association_rate', 'disassociation_rate',
                'affinity', 'experiment_temp', 'buffer_conditions', 'batch']) THEN 'ok'
            ELSE 'missing_columns' END AS status
    FROM csv_headers
    UNION ALL
    SELECT 'protein_files', delivered_at, len(records),
        CASE WHEN document IS NULL THEN 'invalid_json' WHEN NOT json_exists(document, '$.proteins') THEN 'missing_key'
            WHEN len(records) = 0 THEN 'empty'
            WHEN len([r FOR r IN records IF json_type(r, '$.developability_metrics') = 'OBJECT']) < len(records)
            THEN 'missing_metrics' ELSE 'ok' END
    FROM listed
)
SELECT source, delivered_at::DATE AS delivery_day, status, count(*) AS n_files, sum(n_records)::BIGINT AS n_records
FROM verdicts
GROUP BY ALL
