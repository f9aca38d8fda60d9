SELECT run_id, "index", nullif(upper(trim(protein_id, ' ')), '') AS protein_id,
    coalesce(
        CASE WHEN regexp_full_match(experiment_date, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(experiment_date[:-3] || '20' || experiment_date[-2:], '%m/%d/%Y')::DATE END,
        CASE WHEN regexp_full_match(experiment_date, '\d{4}-\d\d-\d\d') AND experiment_date NOT LIKE '0000%'
        THEN try_cast(experiment_date AS DATE) END
    ) AS experiment_day,
    nullif(lower(trim(regexp_replace(buffer_conditions, '(?s) [pP][hH] *\d.*', ''), ' ')), '') AS buffer_name,
    try_cast(regexp_extract(buffer_conditions, ' [pP][hH] *(\d+(\.\d+)?)', 1) AS DOUBLE) AS ph,
    affinity,
    CASE WHEN isfinite(association_rate) AND association_rate > 0
        AND isfinite(disassociation_rate) AND disassociation_rate > 0
        THEN disassociation_rate / association_rate * 1e9 END AS kd_nm
FROM protein_binding
