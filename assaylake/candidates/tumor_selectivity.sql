WITH means AS (
    SELECT protein_id, timepoint, avg(concentration_ug_ml) FILTER (tissue = 'tumor') AS tumor,
        avg(concentration_ug_ml) FILTER (tissue = 'liver') AS liver
    FROM in_vivo_measurements
    WHERE timepoint >= 0 AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0
    GROUP BY protein_id, timepoint
    HAVING tumor IS NOT NULL AND liver IS NOT NULL
), strips AS (
    SELECT protein_id, timepoint - lag(timepoint) OVER curve AS hours,
        (tumor + lag(tumor) OVER curve) / 2 AS in_tumor, (liver + lag(liver) OVER curve) / 2 AS in_liver
    FROM means
    WINDOW curve AS (PARTITION BY protein_id ORDER BY timepoint)
), areas AS (
    SELECT protein_id, sum(hours * in_tumor) AS tumor_auc, sum(hours * in_liver) AS liver_auc,
        tumor_auc / liver_auc AS selectivity
    FROM strips
    GROUP BY protein_id
    HAVING liver_auc > 0
)
SELECT target, protein_id, (row_number() OVER (PARTITION BY target ORDER BY selectivity DESC, protein_id))::INTEGER AS place,
    tumor_auc, liver_auc, selectivity
FROM (SELECT DISTINCT target, protein_id FROM protein_info WHERE target IS NOT NULL)
JOIN areas USING (protein_id)
QUALIFY place <= 5
