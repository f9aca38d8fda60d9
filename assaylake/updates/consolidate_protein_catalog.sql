WITH entries AS (
    SELECT upper(trim(protein_id, ' ')) AS protein_id, run_id, true AS in_catalog,
        CASE WHEN regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+') THEN sequence END AS sequence,
        CASE WHEN isfinite(molecular_weight_da) AND molecular_weight_da > 0 THEN molecular_weight_da END
            AS molecular_weight_da,
        CASE WHEN theoretical_pi BETWEEN 0 AND 14 THEN theoretical_pi END AS theoretical_pi,
        nullif(lower(trim(structure_type, ' ' || chr(9) || chr(160))), '') AS structure_type,
        nullif(trim(target, ' ' || chr(9) || chr(160)), '') AS target
    FROM protein_info
    UNION ALL BY NAME
    SELECT upper(trim(protein_id, ' ')) AS protein_id, run_id,
        CASE WHEN aggregation_score BETWEEN 0 AND 1 THEN aggregation_score END AS aggregation_score,
        CASE WHEN stability_score BETWEEN 0 AND 1 THEN stability_score END AS stability_score,
        CASE WHEN isfinite(expression_level_mg_l) AND expression_level_mg_l >= 0 THEN expression_level_mg_l END
            AS expression_level_mg_l
    FROM protein_developability_metrics
)
SELECT protein_id,
    first(sequence ORDER BY sequence IS NULL, run_id DESC, sequence DESC) AS sequence,
    first(molecular_weight_da ORDER BY molecular_weight_da IS NULL, run_id DESC, molecular_weight_da DESC)
        AS molecular_weight_da,
    first(theoretical_pi ORDER BY theoretical_pi IS NULL, run_id DESC, theoretical_pi DESC) AS theoretical_pi,
    first(structure_type ORDER BY structure_type IS NULL, run_id DESC, structure_type DESC) AS structure_type,
    first(target ORDER BY target IS NULL, run_id DESC, target DESC) AS target,
    first(aggregation_score ORDER BY aggregation_score IS NULL, run_id DESC, aggregation_score DESC)
        AS aggregation_score,
    first(stability_score ORDER BY stability_score IS NULL, run_id DESC, stability_score DESC)
        AS stability_score,
    first(expression_level_mg_l ORDER BY expression_level_mg_l IS NULL, run_id DESC, expression_level_mg_l DESC)
        AS expression_level_mg_l,
    count(in_catalog) AS n_catalog_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT entries.sequence) > 1 THEN 'sequence' END,
        CASE WHEN count(DISTINCT entries.molecular_weight_da) > 1 THEN 'molecular_weight_da' END,
        CASE WHEN count(DISTINCT entries.theoretical_pi) > 1 THEN 'theoretical_pi' END,
        CASE WHEN count(DISTINCT entries.structure_type) > 1 THEN 'structure_type' END,
        CASE WHEN count(DISTINCT entries.target) > 1 THEN 'target' END,
        CASE WHEN count(DISTINCT entries.aggregation_score) > 1 THEN 'aggregation_score' END,
        CASE WHEN count(DISTINCT entries.stability_score) > 1 THEN 'stability_score' END,
        CASE WHEN count(DISTINCT entries.expression_level_mg_l) > 1 THEN 'expression_level_mg_l' END
    ) AS conflicting_fields
FROM entries
WHERE protein_id <> ''
GROUP BY protein_id
HAVING count(in_catalog) > 0
