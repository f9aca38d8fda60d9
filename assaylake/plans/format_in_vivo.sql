WITH trimmed AS (
    SELECT nullif(trim(COLUMNS(['molecule', 'mouse_id', 'date', 'tissue', 'protein_id', 'payload']),
            ' ' || chr(9) || chr(160)), ''),
        timepoint, concentration_ug_ml, run_id
    FROM in_vivo_measurements
)
SELECT upper(molecule) AS molecule, upper(mouse_id) AS mouse_id,
    coalesce(
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
        THEN try_cast(date AS DATE) END
    ) AS sample_date,
    lower(tissue) AS tissue, CASE WHEN timepoint >= 0 THEN timepoint END AS timepoint,
    upper(protein_id) AS protein_id, upper(payload) AS payload,
    CASE WHEN isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0 THEN concentration_ug_ml END AS concentration_ug_ml,
    run_id
FROM trimmed
