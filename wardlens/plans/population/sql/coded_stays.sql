-- uses: stay_details, mortality_flags
SELECT DISTINCT icd9_code, icustay_id, los_icu, death_icu
FROM stay_details JOIN mortality_flags USING (icustay_id) JOIN diagnoses_icd USING (hadm_id)
WHERE icd9_code IS NOT NULL
