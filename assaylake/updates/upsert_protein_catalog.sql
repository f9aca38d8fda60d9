WITH winners AS (
    SELECT protein_id, sequence, molecular_weight_da, theoretical_pi, structure_type, target
    FROM protein_updates
    WHERE protein_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, 1000::BIGINT AS run_id,
    CASE WHEN protein_id IN (SELECT protein_id FROM protein_info) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM protein_info ANTI JOIN winners USING (protein_id)
