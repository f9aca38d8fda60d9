WITH tested AS (
    SELECT protein_id, count(DISTINCT mouse_id) AS n_mice_tested, count(DISTINCT tissue) AS n_tissues_tested,
        avg(concentration_ug_ml) AS overall_mean_conc
    FROM in_vivo_measurements
    GROUP BY protein_id
)
SELECT protein_id, sequence, molecular_weight_da, theoretical_pi, structure_type, target, 1000 AS run_id,
    aggregation_score AS agg_score, stability_score AS stab_score, expression_level_mg_l AS expression_level,
    n_mice_tested, n_tissues_tested, overall_mean_conc
FROM protein_info
LEFT JOIN protein_developability_metrics USING (protein_id)
LEFT JOIN tested USING (protein_id)
