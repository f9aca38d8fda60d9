WITH medians AS (
    SELECT protein_id, quantile_disc(affinity, 0.5) AS median_affinity, count(*) AS n_experiments
    FROM protein_binding
    WHERE isfinite(affinity) AND affinity > 0
    GROUP BY protein_id
    HAVING count(*) >= 2
)
SELECT target, protein_id, (row_number() OVER (PARTITION BY target ORDER BY median_affinity, protein_id))::INTEGER AS place,
    median_affinity, n_experiments
FROM (SELECT DISTINCT target, protein_id FROM protein_info WHERE target IS NOT NULL)
JOIN medians USING (protein_id)
QUALIFY place <= 10
