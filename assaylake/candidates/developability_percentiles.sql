WITH members AS (
    SELECT DISTINCT protein_id, lower(structure_type) AS structure_type
    FROM protein_info
    WHERE protein_id IS NOT NULL AND structure_type IS NOT NULL
), medians AS (
    SELECT protein_id,
        quantile_disc(aggregation_score, 0.5) FILTER (aggregation_score BETWEEN 0 AND 1) AS aggregation,
        quantile_disc(stability_score, 0.5) FILTER (stability_score BETWEEN 0 AND 1) AS stability,
        quantile_disc(expression_level_mg_l, 0.5)
            FILTER (isfinite(expression_level_mg_l) AND expression_level_mg_l >= 0) AS expression
    FROM protein_developability_metrics
    GROUP BY protein_id
)
SELECT protein_id, structure_type,
    CASE WHEN aggregation IS NOT NULL
        THEN cume_dist() OVER (PARTITION BY structure_type, aggregation IS NULL ORDER BY aggregation) END AS aggregation_share,
    CASE WHEN stability IS NOT NULL
        THEN cume_dist() OVER (PARTITION BY structure_type, stability IS NULL ORDER BY stability) END AS stability_share,
    CASE WHEN expression IS NOT NULL
        THEN cume_dist() OVER (PARTITION BY structure_type, expression IS NULL ORDER BY expression) END AS expression_share
FROM members
LEFT JOIN medians USING (protein_id)
