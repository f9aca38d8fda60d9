WITH used AS (
    SELECT *, lower(trim(tissue, ' ')) AS organ
    FROM in_vivo_measurements
    WHERE protein_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
)
SELECT protein_id, payload, timepoint,
    avg(concentration_ug_ml) FILTER (organ = 'plasma') AS plasma,
    avg(concentration_ug_ml) FILTER (organ = 'tumor') AS tumor,
    avg(concentration_ug_ml) FILTER (organ = 'liver') AS liver,
    avg(concentration_ug_ml) FILTER (organ = 'kidney') AS kidney,
    avg(concentration_ug_ml) FILTER (organ = 'spleen') AS spleen,
    avg(concentration_ug_ml) FILTER (organ NOT IN ('plasma', 'tumor', 'liver', 'kidney', 'spleen')) AS other_tissues,
    count(*) AS n_observations
FROM used
GROUP BY protein_id, payload, timepoint
