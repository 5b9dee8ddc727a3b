-- uses: whole_sepsis_cohort, exposure_groups
SELECT * EXCLUDE (n_samples) REPLACE (
           CASE WHEN admission_type IN ('EMERGENCY', 'URGENT') THEN 'Emergency/Urgent'
                WHEN admission_type = 'ELECTIVE' THEN 'Elective' ELSE admission_type END AS admission_type
       )
FROM whole_sepsis_cohort JOIN exposure_groups USING (icustay_id)
WHERE hypero2 != 'hypo'
