-- uses: gas_panels
SELECT s.subject_id, s.icustay_id, g.* EXCLUDE (subject_id, n_results)
FROM gas_panels g JOIN icustays s ON s.subject_id = g.subject_id
WHERE g.specimen = 'ART'
