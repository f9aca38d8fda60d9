WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day
    FROM in_vivo_measurements
), checked AS (
    SELECT unnest([
        CASE WHEN molecule IS NULL OR mouse_id IS NULL OR tissue IS NULL OR timepoint IS NULL OR protein_id IS NULL
            THEN 'missing_key' END,
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN timepoint < 0 THEN 'negative_timepoint' END,
        CASE WHEN (isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0) IS NOT TRUE THEN 'bad_concentration' END,
        CASE WHEN molecule <> protein_id || coalesce('-' || payload, '') THEN 'molecule_mismatch' END
    ]) AS check_name, * EXCLUDE (day)
    FROM dated
)
SELECT * FROM checked WHERE check_name IS NOT NULL
