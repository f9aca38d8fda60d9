WITH files AS (
    SELECT 'binding_files' AS source, * FROM binding_files
    UNION ALL
    SELECT 'protein_files', * FROM protein_files
)
SELECT source, file_id, file_name, first_value(file_id) OVER copies AS original_id,
    file_name <> first_value(file_name) OVER copies AS renamed
FROM files
WHERE content <> ''
WINDOW copies AS (PARTITION BY source, content ORDER BY delivered_at, file_id)
QUALIFY file_id <> original_id
