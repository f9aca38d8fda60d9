WITH everything AS (
    SELECT *, CASE WHEN isfinite(concentration_ug_ml) THEN concentration_ug_ml END AS value
    FROM (SELECT * FROM in_vivo_measurements UNION ALL BY NAME SELECT *, true AS delivered FROM in_vivo_delivery)
)
SELECT protein_id, tissue, timepoint, count(*) AS n_observations,
    avg(value) AS mean_concentration, stddev_samp(value) AS std_concentration,
    min(value) AS min_concentration, max(value) AS max_concentration, count(delivered) AS n_added
FROM everything
GROUP BY protein_id, tissue, timepoint
