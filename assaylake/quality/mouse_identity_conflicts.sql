WITH claims AS (
    SELECT mouse_id, molecule, timepoint, count(*) AS n_rows
    FROM in_vivo_measurements
    WHERE mouse_id IS NOT NULL AND molecule IS NOT NULL AND timepoint IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(molecule) OVER mouse AS likely_molecule, first_value(timepoint) OVER mouse AS likely_timepoint,
    first_value(n_rows) OVER mouse AS likely_n_rows
FROM claims
WINDOW mouse AS (PARTITION BY mouse_id ORDER BY n_rows DESC, molecule DESC, timepoint DESC)
QUALIFY row_number() OVER mouse > 1
