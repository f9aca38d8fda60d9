WITH checked AS (
    SELECT 'protein_info' AS table_name, run_id, protein_id, [
        CASE WHEN regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+') IS NOT TRUE THEN 'bad_sequence' END,
        CASE WHEN molecular_weight_da <= 0 OR NOT isfinite(molecular_weight_da) THEN 'bad_weight' END,
        CASE WHEN isnan(theoretical_pi) OR theoretical_pi NOT BETWEEN 0 AND 14 THEN 'bad_pi' END
    ] AS failed
    FROM protein_info
    UNION ALL
    SELECT 'protein_developability_metrics', run_id, protein_id, [
        CASE WHEN isnan(aggregation_score) OR aggregation_score NOT BETWEEN 0 AND 1 THEN 'bad_aggregation' END,
        CASE WHEN isnan(stability_score) OR stability_score NOT BETWEEN 0 AND 1 THEN 'bad_stability' END,
        CASE WHEN expression_level_mg_l < 0 OR NOT isfinite(expression_level_mg_l) THEN 'bad_expression' END
    ]
    FROM protein_developability_metrics
), keyed AS (
    SELECT *, CASE WHEN protein_id IS NULL THEN 'missing_protein_id'
        WHEN count(*) OVER (PARTITION BY table_name, run_id, protein_id) > 1 THEN 'repeated_protein_id' END AS key_failure
    FROM checked
), findings AS (
    SELECT table_name, run_id, protein_id, unnest(list_append(failed, key_failure)) AS check_name FROM keyed
)
SELECT *, count(*) AS n_rows FROM findings WHERE check_name IS NOT NULL GROUP BY ALL
