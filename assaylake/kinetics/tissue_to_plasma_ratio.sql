WITH levels AS (
    SELECT protein_id, mouse_id, tissue, timepoint, avg(concentration_ug_ml) AS level
    FROM in_vivo_measurements
    WHERE isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY ALL
), ratios AS (
    SELECT protein_id, organ.tissue, timepoint, organ.level / plasma.level AS ratio
    FROM levels AS organ
    JOIN levels AS plasma USING (protein_id, mouse_id, timepoint)
    WHERE organ.tissue <> 'plasma' AND plasma.tissue = 'plasma' AND plasma.level > 0
)
SELECT protein_id, tissue, timepoint, count(*) AS n_mice,
    avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios
GROUP BY ALL
