WITH arms AS (
    SELECT protein_id, tissue, timepoint, payload, count(*) AS n, avg(concentration_ug_ml) AS level,
        CASE WHEN count(DISTINCT concentration_ug_ml) > 1 THEN var_samp(concentration_ug_ml) / count(*) ELSE 0 END AS noise
    FROM in_vivo_measurements
    WHERE isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY protein_id, tissue, timepoint, payload
    HAVING count(*) >= 3
)
SELECT protein_id, tissue, timepoint, a.payload AS payload_a, b.payload AS payload_b,
    a.n AS n_a, b.n AS n_b, a.level AS mean_a, b.level AS mean_b,
    (a.level - b.level) / nullif(sqrt(a.noise + b.noise), 0) AS t_statistic,
    (a.noise + b.noise) ^ 2 / nullif(a.noise ^ 2 / (a.n - 1) + b.noise ^ 2 / (b.n - 1), 0) AS degrees_of_freedom
FROM arms AS a
JOIN arms AS b USING (protein_id, tissue, timepoint)
WHERE a.payload < b.payload
