WITH exposures AS (
    SELECT protein_id, tissue, quantile_disc(concentration_ug_ml, 0.5) AS x
    FROM in_vivo_measurements
    WHERE tissue IS NOT NULL AND timepoint = 24 AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY ALL
), readings AS (
    SELECT protein_id, 'affinity' AS property, affinity AS value FROM protein_binding
    UNION ALL SELECT protein_id, 'molecular_weight_da', molecular_weight_da FROM protein_info
    UNION ALL SELECT protein_id, 'theoretical_pi', theoretical_pi FROM protein_info
    UNION ALL SELECT protein_id, 'aggregation_score', aggregation_score FROM protein_developability_metrics
    UNION ALL SELECT protein_id, 'stability_score', stability_score FROM protein_developability_metrics
), properties AS (
    SELECT protein_id, property, quantile_disc(value, 0.5) AS y
    FROM readings
    WHERE isfinite(value) AND value >= 0
    GROUP BY ALL
), ranked AS (
    SELECT tissue, property,
        rank() OVER (PARTITION BY tissue, property ORDER BY x)
            + (count(*) OVER (PARTITION BY tissue, property, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY tissue, property ORDER BY y)
            + (count(*) OVER (PARTITION BY tissue, property, y) - 1) / 2 AS y_rank
    FROM exposures
    JOIN properties USING (protein_id)
)
SELECT tissue, property, count(*) AS n_proteins,
    CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
GROUP BY tissue, property
HAVING count(*) >= 10
