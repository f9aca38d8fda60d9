WITH experiments AS (
    SELECT protein_id, ln(affinity) AS level,
        CASE WHEN regexp_full_match(experiment_date, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(experiment_date[:-3] || '20' || experiment_date[-2:], '%m/%d/%Y')::DATE END AS experiment_day
    FROM protein_binding
    WHERE protein_id IS NOT NULL AND isfinite(affinity) AND affinity > 0 AND experiment_day IS NOT NULL
), compared AS (
    SELECT *, level - avg(level) OVER (PARTITION BY protein_id ORDER BY experiment_day
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS shift
    FROM experiments
), proteins AS (
    SELECT experiment_day, protein_id, count(*) AS n, avg(shift) AS shift FROM compared GROUP BY ALL
)
SELECT experiment_day, sum(n)::BIGINT AS n_experiments, count(shift) AS n_proteins, exp(avg(shift)) AS fold_shift,
    n_proteins >= 5 AND fold_shift NOT BETWEEN 1 / 1.5 AND 1.5 AS is_shifted
FROM proteins
GROUP BY experiment_day
