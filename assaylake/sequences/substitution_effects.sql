WITH chosen AS (
    SELECT protein_id, min(sequence) AS sequence
    FROM protein_info
    WHERE protein_id IS NOT NULL AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+')
    GROUP BY protein_id
), affinities AS (
    SELECT protein_id, avg(ln(affinity)) AS log_affinity
    FROM protein_binding
    WHERE isfinite(affinity) AND affinity > 0
    GROUP BY protein_id
), sequences AS (
    SELECT sequence, avg(log_affinity) AS log_affinity FROM chosen LEFT JOIN affinities USING (protein_id) GROUP BY sequence
), masked AS (
    SELECT log_affinity, sequence[position] AS residue,
        md5(left(sequence, position - 1) || '*' || substr(sequence, position + 1)) AS pattern
    FROM (SELECT *, unnest(range(1, length(sequence) + 1)) AS position FROM sequences)
)
SELECT a.residue AS residue_a, b.residue AS residue_b, count(*) AS n_pairs,
    count(b.log_affinity - a.log_affinity) AS n_measured,
    exp(avg(b.log_affinity - a.log_affinity)) AS affinity_ratio,
    exp(max(abs(b.log_affinity - a.log_affinity))) AS largest_fold
FROM masked AS a
JOIN masked AS b USING (pattern)
WHERE a.residue < b.residue
GROUP BY ALL
