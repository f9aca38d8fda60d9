WITH experiments AS (
    SELECT *, CASE WHEN isfinite(affinity) AND affinity > 5.0 THEN affinity END AS kept FROM protein_binding
)
SELECT protein_id, count(experiments.run_id) AS n_experiments, count(kept) AS n_kept,
    count(DISTINCT batch) FILTER (kept IS NOT NULL) AS n_batches, exp(avg(ln(kept))) AS geo_mean_affinity,
    quantile_disc(kept, 0.5) AS median_affinity, min(kept) AS min_affinity, max(kept) AS max_affinity
FROM (SELECT DISTINCT protein_id FROM protein_info WHERE protein_id IS NOT NULL)
LEFT JOIN experiments USING (protein_id)
GROUP BY protein_id
