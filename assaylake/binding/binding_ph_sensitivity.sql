WITH used AS (
    SELECT protein_id, ln(affinity) AS level,
        try_cast(regexp_extract(buffer_conditions, ' [pP][hH] *(\d+(\.\d+)?)', 1) AS DOUBLE) AS ph
    FROM protein_binding
    WHERE protein_id IS NOT NULL AND isfinite(affinity) AND affinity > 0
)
SELECT protein_id, count(*) AS n_experiments, min(ph) AS min_ph, max(ph) AS max_ph, regr_slope(level, ph) AS slope,
    exp(regr_intercept(level, ph) + 7 * regr_slope(level, ph)) AS affinity_at_ph7
FROM used
WHERE ph <= 14
GROUP BY protein_id
HAVING count(DISTINCT ph) >= 3
