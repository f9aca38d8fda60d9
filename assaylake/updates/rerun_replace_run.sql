WITH afterwards AS (
    SELECT * FROM in_vivo_measurements WHERE run_id <> (SELECT max(id) FROM start_info)
    UNION ALL BY NAME
    SELECT *, (SELECT max(id) FROM start_info) AS run_id FROM in_vivo_delivery
)
SELECT run_id, count(*) AS n_rows, count(DISTINCT protein_id) AS n_proteins,
    avg(concentration_ug_ml) FILTER (isfinite(concentration_ug_ml)) AS mean_concentration
FROM afterwards
GROUP BY run_id
