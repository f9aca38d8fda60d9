WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day
    FROM in_vivo_measurements
    WHERE protein_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
), means AS (
    SELECT protein_id, date_trunc('quarter', day)::DATE AS quarter_start, tissue, timepoint,
        avg(concentration_ug_ml) AS level, count(*) AS n
    FROM dated
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT own.protein_id, quarter_start, tissue, timepoint, own.level AS mean_concentration, control.level AS control_mean,
    coalesce(control.n, 0) AS n_control, own.level / nullif(control.level, 0) AS fold_of_control
FROM means AS own
LEFT JOIN (SELECT * FROM means WHERE protein_id = 'PX-00000001') AS control USING (quarter_start, tissue, timepoint)
WHERE own.protein_id <> 'PX-00000001'
