WITH stages AS (
    SELECT target,
        protein_id IN (SELECT protein_id FROM protein_developability_metrics) AS with_metrics,
        protein_id IN (SELECT protein_id FROM protein_binding WHERE affinity > 5.0 AND NOT isnan(affinity)) AS with_binding,
        protein_id IN (SELECT protein_id FROM in_vivo_measurements) AS dosed,
        protein_id IN (
            SELECT protein_id FROM in_vivo_measurements
            WHERE tissue = 'tumor' AND isfinite(concentration_ug_ml) AND concentration_ug_ml > 0
        ) AS in_tumor
    FROM (SELECT DISTINCT target, protein_id FROM protein_info WHERE protein_id IS NOT NULL)
)
SELECT target, count(*) AS n_registered, count(*) FILTER (with_metrics) AS n_with_metrics,
    count(*) FILTER (with_metrics AND with_binding) AS n_with_binding,
    count(*) FILTER (with_metrics AND with_binding AND dosed) AS n_dosed,
    count(*) FILTER (with_metrics AND with_binding AND in_tumor) AS n_in_tumor
FROM stages
GROUP BY target
