WITH judged AS (
    SELECT protein_id, NOT isnan(affinity) AS has_number, unnest([0, 1, 2, 5, 10, 20])::DOUBLE AS threshold, affinity
    FROM protein_binding
)
SELECT threshold, count(*) FILTER (has_number AND affinity > threshold) AS n_rows_kept,
    count(*) - n_rows_kept AS n_rows_dropped,
    count(DISTINCT protein_id) FILTER (has_number AND affinity > threshold) AS n_proteins_kept,
    count(DISTINCT protein_id) FILTER (has_number) - n_proteins_kept AS n_proteins_lost
FROM judged
GROUP BY threshold
