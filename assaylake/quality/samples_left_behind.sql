WITH samples AS (
    SELECT molecule, max(run_id) AS run_id, bool_or(run_id = (SELECT max(id) FROM start_info)) AS reloaded
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
    GROUP BY molecule, mouse_id, tissue, timepoint
)
SELECT molecule, count(*) AS n_samples, count(*) FILTER (NOT reloaded) AS n_left_behind,
    min(run_id) FILTER (NOT reloaded) AS oldest_run_needed
FROM samples
GROUP BY molecule
HAVING n_left_behind > 0
