WITH once AS (
    SELECT DISTINCT protein_id, update_id, changed_at,
        (sequence, molecular_weight_da, theoretical_pi, structure_type, target, developability_metrics.aggregation_score,
         developability_metrics.stability_score, developability_metrics.expression_level_mg_l) AS content
    FROM protein_updates
    WHERE protein_id IS NOT NULL
), compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY protein_id ORDER BY changed_at, update_id) AS opens
    FROM once
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY protein_id ORDER BY changed_at, update_id))::INTEGER AS version
    FROM compared
)
SELECT protein_id, version, min(update_id) FILTER (opens) AS update_id, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY protein_id ORDER BY version) AS valid_to, count(*) AS n_updates
FROM numbered
GROUP BY protein_id, version
