SELECT protein_id, tissue, timepoint, count(*) AS n_observations,
    avg(concentration_ug_ml) AS mean_concentration, stddev_samp(concentration_ug_ml) AS std_concentration,
    min(concentration_ug_ml) AS min_concentration, max(concentration_ug_ml) AS max_concentration
FROM (SELECT DISTINCT * EXCLUDE (run_id) FROM in_vivo_measurements)
WHERE isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
GROUP BY protein_id, tissue, timepoint
