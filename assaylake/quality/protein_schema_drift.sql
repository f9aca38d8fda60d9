WITH documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM protein_files
), listed AS (
    SELECT *, CASE WHEN json_type(document, '$.proteins') = 'ARRAY'
        THEN json_extract(document, '$.proteins[*]') ELSE [] END AS records
    FROM documents
), objects AS (
    SELECT file_id, delivered_at, '' AS prefix, unnest(records) AS object FROM listed
    UNION ALL
    SELECT file_id, delivered_at, 'developability_metrics.', json_extract(unnest(records), '$.developability_metrics')
    FROM listed
), fields AS (
    SELECT file_id, delivered_at, prefix || member.key AS field_name, member.type
    FROM objects, json_each(object) AS member
    WHERE json_type(object) = 'OBJECT'
)
SELECT field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS n_records, count(DISTINCT file_id) AS n_files, min(delivered_at) AS first_seen
FROM fields
GROUP BY ALL
