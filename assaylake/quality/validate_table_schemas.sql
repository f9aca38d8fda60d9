WITH measurement AS (
    SELECT ['molecule', 'mouse_id', 'date', 'tissue', 'timepoint', 'protein_id', 'payload', 'concentration_ug_ml']
), described AS (
    SELECT 'in_vivo_delivery' AS table_name, count(*) AS n_rows, (FROM measurement) AS expected,
        (SELECT list(column_name) FROM (DESCRIBE in_vivo_delivery)) AS found
    FROM in_vivo_delivery
    UNION ALL
    SELECT 'in_vivo_measurements', count(*), (FROM measurement),
        (SELECT list(column_name) FROM (DESCRIBE in_vivo_measurements))
    FROM in_vivo_measurements
    UNION ALL
    SELECT 'protein_binding', count(*), ['protein_id', 'target', 'kd_nm'],
        (SELECT list(column_name) FROM (DESCRIBE protein_binding))
    FROM protein_binding
), compared AS (
    SELECT table_name, n_rows,
        [name FOR name IN list_sort(expected) IF NOT list_contains(found, name)] AS missing,
        [name FOR name IN list_sort(found) IF NOT list_contains(expected, name)] AS extra
    FROM described
)
SELECT table_name,
    CASE WHEN n_rows = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status, n_rows,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns
FROM compared
