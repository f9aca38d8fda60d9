WITH experiments AS (
    SELECT protein_id, affinity,
        CASE WHEN regexp_full_match(experiment_date, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(experiment_date[:-3] || '20' || experiment_date[-2:], '%m/%d/%Y')::DATE END AS experiment_day
    FROM protein_binding
    WHERE protein_id IS NOT NULL AND isfinite(affinity) AND affinity > 0 AND experiment_day IS NOT NULL
)
SELECT protein_id, experiment_day, count(*) OVER same_day AS n_experiments,
    exp(avg(ln(affinity)) OVER same_day) AS day_affinity, count(*) OVER baseline AS n_baseline,
    exp(avg(ln(affinity)) OVER baseline) AS baseline_affinity, day_affinity / baseline_affinity AS fold_change
FROM experiments
WINDOW same_day AS (PARTITION BY protein_id, experiment_day),
    baseline AS (PARTITION BY protein_id ORDER BY experiment_day
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY row_number() OVER same_day = 1
