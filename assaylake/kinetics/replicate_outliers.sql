SELECT molecule, tissue, timepoint, mouse_id, concentration_ug_ml,
    quantile_disc(concentration_ug_ml, 0.5) OVER cell AS group_median, count(*) OVER cell AS n_replicates
FROM in_vivo_measurements
WHERE molecule IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
    AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
WINDOW cell AS (PARTITION BY molecule, tissue, timepoint)
QUALIFY n_replicates >= 3 AND group_median > 0
    AND (concentration_ug_ml > 4 * group_median OR concentration_ug_ml < group_median / 4)
