SELECT ['tissue_payload', 'tissue', 'payload', 'total'][grouping(tissue, payload) + 1] AS level,
    tissue, payload, count(*) AS n_observations,
    count(DISTINCT protein_id) AS n_proteins, count(DISTINCT mouse_id) AS n_mice,
    avg(concentration_ug_ml) FILTER (isfinite(concentration_ug_ml)) AS mean_concentration,
    quantile_disc(concentration_ug_ml, 0.5) FILTER (isfinite(concentration_ug_ml)) AS median_concentration
FROM in_vivo_measurements
GROUP BY CUBE (tissue, payload)
