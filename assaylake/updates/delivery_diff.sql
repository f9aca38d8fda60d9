WITH staged AS (
    SELECT molecule, mouse_id, tissue, timepoint, list_sort(list(DISTINCT concentration_ug_ml)) AS old
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT molecule, mouse_id, tissue, timepoint, list_sort(list(DISTINCT concentration_ug_ml)) AS new
    FROM in_vivo_delivery
    WHERE molecule IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
    GROUP BY ALL
)
SELECT molecule, count(*) FILTER (old IS NULL) AS n_new, count(*) FILTER (old = new) AS n_unchanged,
    count(*) FILTER (old <> new) AS n_changed, count(*) FILTER (new IS NULL) AS n_not_resent
FROM staged
FULL JOIN delivered USING (molecule, mouse_id, tissue, timepoint)
GROUP BY molecule
HAVING count(new) > 0
