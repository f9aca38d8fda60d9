SELECT * FROM in_vivo_measurements ANTI JOIN in_vivo_delivery USING (molecule, mouse_id, tissue, timepoint)
UNION ALL BY NAME
SELECT DISTINCT *, 1000 AS run_id
FROM in_vivo_delivery
WHERE molecule IS NOT NULL AND mouse_id IS NOT NULL AND tissue IS NOT NULL AND timepoint IS NOT NULL
