WITH uses AS (
    SELECT 'in_vivo_measurements' AS table_name, run_id, protein_id FROM in_vivo_measurements
    UNION ALL SELECT 'protein_binding', run_id, protein_id FROM protein_binding
    UNION ALL SELECT 'protein_developability_metrics', run_id, protein_id FROM protein_developability_metrics
)
SELECT table_name, run_id, protein_id,
    CASE WHEN protein_id IN (SELECT protein_id FROM protein_info) THEN 'not_in_run' ELSE 'unknown_protein' END AS check_name,
    count(*) AS n_rows
FROM uses
ANTI JOIN protein_info USING (protein_id, run_id)
WHERE protein_id IS NOT NULL
GROUP BY table_name, run_id, protein_id
