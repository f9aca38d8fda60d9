WITH experiments AS (
    SELECT protein_id, affinity,
        CASE WHEN regexp_full_match(experiment_date, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(experiment_date[:-3] || '20' || experiment_date[-2:], '%m/%d/%Y')::DATE END AS experiment_day
    FROM protein_binding
    WHERE protein_id IS NOT NULL AND isfinite(affinity) AND affinity > 0 AND experiment_day IS NOT NULL
), results AS (
    SELECT protein_id, experiment_day, avg(affinity) AS affinity FROM experiments GROUP BY ALL
), samples AS (
    SELECT protein_id,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sample_date,
        tissue, avg(concentration_ug_ml) AS mean_concentration
    FROM in_vivo_measurements
    WHERE protein_id IS NOT NULL AND sample_date IS NOT NULL
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY ALL
)
SELECT samples.*, experiment_day, affinity, (sample_date - experiment_day)::INTEGER AS age_days
FROM samples
ASOF LEFT JOIN results ON samples.protein_id = results.protein_id AND sample_date >= experiment_day
