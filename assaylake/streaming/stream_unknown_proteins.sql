SELECT protein_id, count(*) AS n_rows, (
    SELECT min(known.protein_id) FROM protein_info AS known
    WHERE upper(trim(known.protein_id, ' ')) = upper(trim(arrived.protein_id, ' '))
) AS likely_id
FROM in_vivo_delivery AS arrived
ANTI JOIN protein_info USING (protein_id)
WHERE protein_id IS NOT NULL
GROUP BY protein_id
