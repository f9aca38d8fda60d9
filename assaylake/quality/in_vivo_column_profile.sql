WITH measurements AS (
    SELECT 'in_vivo_measurements' AS table_name, * EXCLUDE (run_id) FROM in_vivo_measurements
    UNION ALL BY NAME
    SELECT 'in_vivo_delivery' AS table_name, * FROM in_vivo_delivery
), texts AS (
    SELECT * REPLACE (timepoint::VARCHAR AS timepoint, (concentration_ug_ml + 0)::VARCHAR AS concentration_ug_ml)
    FROM measurements
), counted AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (molecule, mouse_id, date, tissue, timepoint, protein_id, payload, concentration_ug_ml)
    )
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows, coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
    count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
