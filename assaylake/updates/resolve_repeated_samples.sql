WITH used AS (
    SELECT *, max(run_id) OVER (PARTITION BY molecule, mouse_id, tissue, timepoint) AS latest
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
)
SELECT molecule, mouse_id, tissue, timepoint, max(run_id) AS run_id,
    avg(DISTINCT concentration_ug_ml) FILTER (run_id = latest) AS concentration_ug_ml,
    count(*) AS n_rows, count(DISTINCT concentration_ug_ml) > 1 AS conflicting
FROM used
GROUP BY molecule, mouse_id, tissue, timepoint
