SELECT *, 1000 AS run_id
FROM in_vivo_delivery
WHERE protein_id IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint >= 0
    AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
