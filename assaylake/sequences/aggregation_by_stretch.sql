WITH chosen AS (
    SELECT protein_id, min(sequence) AS sequence
    FROM protein_info
    WHERE protein_id IS NOT NULL AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+')
    GROUP BY protein_id
), scores AS (
    SELECT protein_id, avg(aggregation_score) AS score
    FROM protein_developability_metrics
    WHERE aggregation_score BETWEEN 0 AND 1
    GROUP BY protein_id
), sequences AS (
    SELECT sequence, avg(score) AS score FROM chosen JOIN scores USING (protein_id) GROUP BY sequence
), occurrences AS (
    SELECT DISTINCT sequence, score, substr(sequence, position, 5) AS stretch
    FROM (SELECT *, unnest(range(1, length(sequence) - 3)) AS position FROM sequences)
)
SELECT stretch, count(*) AS n_sequences, avg(score) AS mean_score,
    (avg(score) - (SELECT avg(score) FROM sequences)) * sqrt(count(*))
        / (SELECT nullif(stddev_pop(score), 0) FROM sequences) AS z_score
FROM occurrences
GROUP BY stretch
HAVING count(*) >= 5
