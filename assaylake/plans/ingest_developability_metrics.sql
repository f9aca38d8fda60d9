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
SELECT
    CASE WHEN json_type(record, '$.developability_metrics.aggregation_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record ->> '$.developability_metrics.aggregation_score')::DOUBLE END AS aggregation_score,
    CASE WHEN json_type(record, '$.developability_metrics.stability_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record ->> '$.developability_metrics.stability_score')::DOUBLE END AS stability_score,
    CASE WHEN json_type(record, '$.developability_metrics.expression_level_mg_L') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record ->> '$.developability_metrics.expression_level_mg_L')::DOUBLE END AS expression_level_mg_L,
    record ->> 'protein_id' AS protein_id, 1000 AS run_id
FROM accepted
