SELECT developability_metrics.*, protein_id, update_id
FROM protein_updates
WHERE developability_metrics IS NOT NULL
