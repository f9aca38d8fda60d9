WITH means AS (
    SELECT molecule, tissue, timepoint AS t, avg(concentration_ug_ml) AS c
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND tissue IS NOT NULL AND timepoint >= 0
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml > 0
    GROUP BY ALL
), points AS (
    SELECT *, row_number() OVER backwards AS from_end, lag(t) OVER backwards AS next_t, lag(c) OVER backwards AS next_c
    FROM means
    WINDOW backwards AS (PARTITION BY molecule, tissue ORDER BY t DESC)
), curves AS (
    SELECT molecule, tissue, max(t) AS t_last, arg_max(c, t) AS c_last,
        sum((next_t - t) * (c + next_c) / 2) AS auc_last,
        sum((next_t - t) * (t * c + next_t * next_c) / 2) AS moment_last,
        -regr_slope(ln(c), t) FILTER (from_end <= 3) AS rate
    FROM points
    GROUP BY molecule, tissue
    HAVING count(*) >= 3
)
SELECT molecule, tissue, auc_last, auc_last + c_last / rate AS auc_infinity,
    c_last / rate / auc_infinity AS extrapolated_share,
    (moment_last + c_last * t_last / rate + c_last / rate ** 2) / auc_infinity AS mean_residence_h
FROM curves
WHERE rate > 0.000001
