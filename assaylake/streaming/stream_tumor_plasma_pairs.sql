WITH used AS (
    SELECT * FROM in_vivo_measurements WHERE isfinite(concentration_ug_ml) AND concentration_ug_ml > 0
)
SELECT molecule, mouse_id, timepoint, tumor.concentration_ug_ml AS tumor_concentration,
    plasma.concentration_ug_ml AS plasma_concentration, tumor_concentration / plasma_concentration AS ratio
FROM used AS tumor
JOIN used AS plasma USING (molecule, mouse_id, timepoint)
WHERE tumor.tissue = 'tumor' AND plasma.tissue = 'plasma'
