WITH latest AS (
    SELECT max(id) AS run_id FROM start_info
), measured AS (
    SELECT * FROM in_vivo_measurements SEMI JOIN latest USING (run_id)
), pk AS (
    SELECT count(*) AS n FROM measured GROUP BY protein_id, tissue, timepoint
), exposure AS (
    SELECT count(DISTINCT mouse_id) AS n FROM measured GROUP BY tissue, payload
), master AS (
    SELECT n
    FROM protein_info
    SEMI JOIN latest USING (run_id)
    LEFT JOIN protein_developability_metrics USING (protein_id, run_id)
    LEFT JOIN (SELECT protein_id, count(DISTINCT mouse_id) AS n FROM measured GROUP BY protein_id) USING (protein_id)
), totals AS (
    SELECT 'pk_summary' AS table_name, count(*) AS row_count, sum(n) AS total FROM pk
    UNION ALL SELECT 'tissue_exposure_summary', count(*), sum(n) FROM exposure
    UNION ALL SELECT 'protein_master', count(*), sum(n) FROM master
)
SELECT table_name, (SELECT run_id FROM latest) AS run_id, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM totals
