WITH cells AS (
    SELECT molecule, lower(trim(tissue, ' ' || chr(9) || chr(160))) AS organ, timepoint, count(*) AS n_rows,
        count(DISTINCT mouse_id) FILTER (isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0) AS n_mice
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND tissue IS NOT NULL AND timepoint >= 0
    GROUP BY ALL
)
SELECT molecule, organ AS tissue, timepoint, coalesce(n_mice, 0) AS n_mice, coalesce(n_rows, 0) AS n_rows
FROM (SELECT DISTINCT molecule, organ FROM cells)
JOIN (SELECT DISTINCT molecule, timepoint FROM cells) USING (molecule)
LEFT JOIN cells USING (molecule, organ, timepoint)
WHERE coalesce(cells.n_mice, 0) < 3
