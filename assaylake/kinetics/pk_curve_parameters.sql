WITH means AS (
    SELECT molecule, tissue, timepoint, avg(concentration_ug_ml) AS level
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND tissue IS NOT NULL AND timepoint >= 0
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY ALL
), points AS (
    SELECT *, max(level) OVER (PARTITION BY molecule, tissue) AS peak,
        (lead(timepoint) OVER curve - timepoint) * (lead(level) OVER curve + level) / 2 AS area
    FROM means
    WINDOW curve AS (PARTITION BY molecule, tissue ORDER BY timepoint)
)
SELECT molecule, tissue, count(*) AS n_timepoints, max(level) AS cmax,
    min(timepoint) FILTER (peak - level <= 1e-9 * peak) AS tmax,
    max(timepoint) AS t_last, arg_max(level, timepoint) AS c_last, sum(area) AS auc
FROM points
GROUP BY molecule, tissue
