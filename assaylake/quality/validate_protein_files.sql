WITH documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM protein_files
), listed AS (
    SELECT *, CASE WHEN json_type(document, '$.proteins') = 'ARRAY'
        THEN json_extract(document, '$.proteins[*]') ELSE [] END AS records
    FROM documents
), judged AS (
    SELECT *, len(records) AS n_records,
        len([r FOR r IN records IF json_type(r, '$.developability_metrics') IS DISTINCT FROM 'OBJECT']) AS n_without_metrics
    FROM listed
)
SELECT file_id,
    CASE WHEN document IS NULL THEN 'invalid_json' WHEN NOT json_exists(document, '$.proteins') THEN 'missing_key'
        WHEN n_records = 0 THEN 'empty' WHEN n_without_metrics > 0 THEN 'missing_metrics' ELSE 'ok' END AS status,
    n_records, n_without_metrics
FROM judged
