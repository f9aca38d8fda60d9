WITH last_three AS (
    SELECT molecule, tissue, timepoint, ln(avg(concentration_ug_ml)) AS level
    FROM in_vivo_measurements
    WHERE molecule IS NOT NULL AND tissue IS NOT NULL AND timepoint >= 0
        AND isfinite(concentration_ug_ml) AND concentration_ug_ml > 0
    GROUP BY molecule, tissue, timepoint
    QUALIFY row_number() OVER (PARTITION BY molecule, tissue ORDER BY timepoint DESC) <= 3
)
SELECT molecule, tissue, min(timepoint) AS t_first, max(timepoint) AS t_last,
    CASE WHEN regr_slope(level, timepoint) < -0.000001 THEN -ln(2) / regr_slope(level, timepoint) END AS half_life_h,
    CASE WHEN regr_slope(level, timepoint) < -0.000001 THEN regr_r2(level, timepoint) END AS r_squared
FROM last_three
GROUP BY molecule, tissue
HAVING count(*) = 3
