WITH dated AS (
    SELECT tissue, payload,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day,
        CASE WHEN isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0 THEN concentration_ug_ml END AS usable
    FROM in_vivo_measurements
)
SELECT date_trunc('week', day)::DATE AS week_start, tissue, payload, count(*) AS n_samples, count(usable) AS n_usable,
    avg(usable) AS mean_concentration, max(usable) AS max_concentration
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
