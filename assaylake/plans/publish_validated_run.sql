WITH all_rows AS (
    SELECT 'protein_info' AS table_name, protein_id, run_id,
        regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+') AS fine
    FROM protein_info
    UNION ALL
    SELECT 'protein_developability_metrics', protein_id, run_id,
        coalesce(aggregation_score, 0) BETWEEN 0 AND 1 AND coalesce(stability_score, 0) BETWEEN 0 AND 1
    FROM protein_developability_metrics
    UNION ALL
    SELECT 'protein_binding', protein_id, run_id, isfinite(affinity) AND affinity > 0
    FROM protein_binding
    UNION ALL
    SELECT 'in_vivo_measurements', protein_id, run_id,
        molecule || mouse_id || tissue IS NOT NULL AND timepoint >= 0
            AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    FROM in_vivo_measurements
), of_run AS (
    SELECT table_name, protein_id, protein_id IS NOT NULL AND fine IS TRUE AS sound
    FROM all_rows
    WHERE run_id = (SELECT max(id) FROM start_info)
), parents AS (
    SELECT protein_id, bool_or(sound) AS has_parent FROM of_run WHERE table_name = 'protein_info' GROUP BY protein_id
)
SELECT table_name,
    CASE WHEN NOT sound THEN 'invalid' WHEN has_parent IS NULL THEN 'unknown_protein'
        WHEN NOT has_parent THEN 'parent_invalid' ELSE 'published' END AS outcome,
    count(*) AS n_rows, count(DISTINCT protein_id) AS n_proteins
FROM of_run LEFT JOIN parents USING (protein_id)
GROUP BY ALL
