WITH cleaned AS (
    SELECT protein_id,
        translate(replace(sequence, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS letters
    FROM protein_info
    WHERE protein_id IS NOT NULL
), triples AS (
    SELECT protein_id, position::INTEGER AS position, substr(letters, position, 3) AS triple
    FROM (SELECT *, unnest(range(1, length(letters))) AS position FROM cleaned)
)
SELECT protein_id, 'glycosylation' AS motif, position FROM triples WHERE regexp_full_match(triple, 'N[^P][ST]')
UNION SELECT protein_id, 'deamidation', position FROM triples WHERE triple[:2] IN ('NG', 'NS')
UNION SELECT protein_id, 'isomerization', position FROM triples WHERE triple[:2] IN ('DG', 'DS')
