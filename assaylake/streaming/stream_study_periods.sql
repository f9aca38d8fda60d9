WITH days AS (
    SELECT molecule,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day,
        count(*) AS n, max(timepoint) AS latest
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY molecule ORDER BY day) AS gap FROM days
), studies AS (
    SELECT *, max(day) FILTER (gap IS NULL OR gap > 14) OVER (PARTITION BY molecule ORDER BY day) AS first_date FROM gaps
)
SELECT molecule, first_date, max(day) AS last_date, sum(n)::BIGINT AS n_samples, max(latest) AS last_timepoint
FROM studies
GROUP BY molecule, first_date
