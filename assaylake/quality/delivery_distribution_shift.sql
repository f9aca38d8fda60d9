WITH readings AS (
    SELECT tissue, timepoint, concentration_ug_ml AS c, 1 AS staged FROM in_vivo_measurements
    UNION ALL
    SELECT tissue, timepoint, concentration_ug_ml, 0 FROM in_vivo_delivery
), ranked AS (
    SELECT tissue, timepoint,
        sum(staged) OVER so_far AS staged_so_far, sum(1 - staged) OVER so_far AS delivered_so_far,
        (sum(staged) OVER cell)::BIGINT AS n_staged, (sum(1 - staged) OVER cell)::BIGINT AS n_delivered
    FROM readings
    WHERE tissue IS NOT NULL AND timepoint IS NOT NULL AND isfinite(c) AND c >= 0
    WINDOW cell AS (PARTITION BY tissue, timepoint), so_far AS (PARTITION BY tissue, timepoint ORDER BY c)
), gaps AS (
    SELECT tissue, timepoint, n_staged, n_delivered,
        max(abs(staged_so_far / n_staged - delivered_so_far / n_delivered)) AS gap
    FROM ranked
    WHERE n_staged > 0 AND n_delivered > 0
    GROUP BY ALL
)
SELECT *, gap >= greatest(0.2, sqrt(-ln(0.0005) / 2 * (1 / n_staged + 1 / n_delivered))) AS is_shifted FROM gaps
