WITH staged AS (
    SELECT run_id, 'in_vivo' AS kind,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day
    FROM in_vivo_measurements
    UNION ALL SELECT run_id, 'binding', NULL FROM protein_binding
    UNION ALL SELECT run_id, 'info', NULL FROM protein_info
    UNION ALL SELECT run_id, 'metrics', NULL FROM protein_developability_metrics
)
SELECT coalesce(id, run_id) AS run_id, id IS NOT NULL AS registered, de_version, start_date_time,
    count(*) FILTER (kind = 'binding') AS n_binding, count(*) FILTER (kind = 'info') AS n_info,
    count(*) FILTER (kind = 'metrics') AS n_metrics, count(*) FILTER (kind = 'in_vivo') AS n_in_vivo,
    min(day) AS first_sample, max(day) AS last_sample, count(*) FILTER (start_date_time::DATE - day > 60) AS n_late
FROM start_info
FULL JOIN staged ON id = run_id
GROUP BY ALL
