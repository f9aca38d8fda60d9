WITH weighed AS (
    SELECT run_id, protein_id, molecular_weight_da, 18.0153 + list_sum([
        -- Average residue masses in daltons, in the order of the letters.
        [71.0788, 103.1388, 115.0886, 129.1155, 147.1766, 57.0519, 137.1411, 113.1594, 128.1741, 113.1594,
         131.1926, 114.1038, 97.1167, 128.1307, 156.1875, 87.0782, 101.1051, 99.1326, 186.2132, 163.1760
        ][strpos('ACDEFGHIKLMNPQRSTVWY', letter)] FOR letter IN string_split(sequence, '')
    ])::DOUBLE AS sequence_mass_da
    FROM protein_info
    WHERE regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+')
        AND isfinite(molecular_weight_da) AND molecular_weight_da > 0
), compared AS (
    SELECT *, molecular_weight_da / sequence_mass_da AS ratio FROM weighed
)
SELECT * EXCLUDE (ratio),
    CASE WHEN ratio / 10 ** round(log10(ratio)) BETWEEN 1 / 1.2 AND 1.2 THEN 'decimal_point' ELSE 'unknown' END
        AS likely_cause
FROM compared
WHERE ratio NOT BETWEEN 1 / 1.2 AND 1.2
