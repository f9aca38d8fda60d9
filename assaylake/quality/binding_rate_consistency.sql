WITH experiments AS (
    SELECT *, disassociation_rate / association_rate * 1e9 AS kd_nm,
        greatest(affinity / kd_nm, kd_nm / affinity) AS fold
    FROM protein_binding
    WHERE isfinite(affinity) AND affinity > 0 AND isfinite(association_rate) AND association_rate > 0
        AND isfinite(disassociation_rate) AND disassociation_rate > 0
)
SELECT run_id, index, protein_id, affinity, kd_nm,
    CASE WHEN fold / 60 BETWEEN 1 / 1.5 AND 1.5 THEN 'minutes_for_seconds'
        WHEN fold / 1000 BETWEEN 1 / 1.5 AND 1.5 THEN 'metric_prefix' ELSE 'unknown' END AS likely_cause
FROM experiments
WHERE fold > 3
