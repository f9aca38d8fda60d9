WITH affinities AS (
    SELECT protein_id, quantile_disc(affinity, 0.5) AS affinity
    FROM protein_binding
    WHERE isfinite(affinity) AND affinity > 0
    GROUP BY protein_id
), scores AS (
    SELECT protein_id,
        quantile_disc(aggregation_score, 0.5) FILTER (aggregation_score BETWEEN 0 AND 1) AS aggregation_score,
        quantile_disc(stability_score, 0.5) FILTER (stability_score BETWEEN 0 AND 1) AS stability_score
    FROM protein_developability_metrics
    GROUP BY protein_id
), entries AS (
    SELECT target, protein_id, affinity, aggregation_score, stability_score
    FROM (SELECT DISTINCT target, protein_id FROM protein_info WHERE target IS NOT NULL)
    JOIN affinities USING (protein_id)
    JOIN scores USING (protein_id)
    WHERE aggregation_score IS NOT NULL AND stability_score IS NOT NULL
)
SELECT * FROM entries AS own
WHERE NOT EXISTS (
    SELECT 1 FROM entries AS rival
    WHERE rival.target = own.target AND rival.affinity <= own.affinity
        AND rival.aggregation_score <= own.aggregation_score AND rival.stability_score >= own.stability_score
        AND (rival.affinity < own.affinity OR rival.aggregation_score < own.aggregation_score
            OR rival.stability_score > own.stability_score)
)
