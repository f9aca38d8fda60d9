WITH documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM protein_files
), listed AS (
    SELECT *, CASE WHEN json_type(document, '$.proteins') = 'ARRAY'
        THEN json_extract(document, '$.proteins[*]') ELSE [] END AS records
    FROM documents
), judged AS (
    SELECT *, len(records) AS n_records,
        len([r FOR r IN records IF json_type(r, '$.developability_metrics') IS DISTINCT FROM 'OBJECT']) AS n_without_metrics
    FROM listed
), accepted AS (
    SELECT unnest(records) AS record FROM judged WHERE n_without_metrics = 0
)
SELECT record ->> 'protein_id' AS protein_id, record ->> 'sequence' AS sequence,
    CASE WHEN json_type(record, '$.molecular_weight_da') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record ->> '$.molecular_weight_da')::DOUBLE END AS molecular_weight_da,
    CASE WHEN json_type(record, '$.theoretical_pi') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record ->> '$.theoretical_pi')::DOUBLE END AS theoretical_pi,
    record ->> 'structure_type' AS structure_type, record ->> 'target' AS target, 1000 AS run_id
FROM accepted
