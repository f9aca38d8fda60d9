WITH updates AS (
    SELECT protein_id, update_id, changed_at, (changed_at, update_id) AS place, developability_metrics.*
    FROM protein_updates
    WHERE protein_id IS NOT NULL
)
SELECT protein_id, arg_max(update_id, place) AS last_update_id, max(changed_at) AS changed_at,
    arg_max(aggregation_score, place) AS aggregation_score, arg_max(stability_score, place) AS stability_score,
    arg_max(expression_level_mg_l, place) AS expression_level_mg_l
FROM updates
GROUP BY protein_id
