WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(experiment_date, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(experiment_date[:-3] || '20' || experiment_date[-2:], '%m/%d/%Y')::DATE END AS day
    FROM protein_binding
), checked AS (
    SELECT run_id, "index", unnest([
        CASE WHEN coalesce(trim(protein_id, ' '), '') = '' THEN 'missing_protein_id' END,
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN association_rate <= 0 OR NOT isfinite(association_rate) THEN 'bad_association_rate' END,
        CASE WHEN disassociation_rate <= 0 OR NOT isfinite(disassociation_rate) THEN 'bad_disassociation_rate' END,
        CASE WHEN affinity <= 0 OR NOT isfinite(affinity) THEN 'bad_affinity' END,
        CASE WHEN isnan(experiment_temp) OR experiment_temp NOT BETWEEN 0 AND 100 THEN 'bad_temperature' END
    ]) AS check_name, protein_id
    FROM dated
)
SELECT * FROM checked WHERE check_name IS NOT NULL
