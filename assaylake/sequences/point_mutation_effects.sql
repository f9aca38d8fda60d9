WITH chosen AS (
    SELECT protein_id, min(sequence) AS sequence
    FROM protein_info
    WHERE protein_id IS NOT NULL AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+')
    GROUP BY protein_id
), affinities AS (
    SELECT protein_id, exp(avg(ln(affinity))) AS affinity
    FROM protein_binding
    WHERE isfinite(affinity) AND affinity > 0
    GROUP BY protein_id
), masked AS (
    SELECT protein_id, affinity, position, sequence[position] AS residue,
        md5(left(sequence, position - 1) || '*' || substr(sequence, position + 1)) AS pattern
    FROM (SELECT *, unnest(range(1, length(sequence) + 1)) AS position FROM chosen LEFT JOIN affinities USING (protein_id))
)
SELECT a.protein_id AS protein_a, b.protein_id AS protein_b, a.position::INTEGER AS position,
    a.residue AS residue_a, b.residue AS residue_b, b.affinity / a.affinity AS affinity_ratio
FROM masked AS a
JOIN masked AS b USING (pattern)
WHERE a.protein_id < b.protein_id AND a.residue <> b.residue
