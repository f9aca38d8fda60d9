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
), attempts AS (
    SELECT file_name, file_id, n_records = 0 OR n_without_metrics > 0 AS rejected,
        row_number() OVER arrival AS nth, lead(file_id) OVER arrival AS next_id,
        count(*) OVER (PARTITION BY file_name) AS n_attempts
    FROM judged
    WINDOW arrival AS (PARTITION BY file_name ORDER BY delivered_at, file_id)
)
SELECT file_name, n_attempts, count(*) OVER (PARTITION BY file_name) AS n_rejected, file_id AS last_rejected_id,
    next_id AS recovered_by, CASE WHEN next_id IS NULL THEN 'waiting' ELSE 'recovered' END AS state
FROM attempts
WHERE rejected
QUALIFY nth = max(nth) OVER (PARTITION BY file_name)
