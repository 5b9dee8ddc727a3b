-- uses: comorbidity_flags
SELECT icustay_id, g.* EXCLUDE (hadm_id)
FROM icustays LEFT JOIN (
    SELECT hadm_id,
           greatest(0, congestive_heart_failure, cardiac_arrhythmias, valvular_disease) AS comorbidity_cardio,
           greatest(0, pulmonary_circulation, peripheral_vascular, hypertension) AS comorbidity_vascular,
           greatest(0, paralysis, other_neurological) AS comorbidity_neuro,
           greatest(0, chronic_pulmonary) AS comorbidity_pneumo,
           greatest(0, diabetes_complicated, diabetes_uncomplicated, hypothyroidism) AS comorbidity_metabolic,
           renal_failure AS comorbidity_renal,
           liver_disease AS comorbidity_liver,
           greatest(0, lymphoma, metastatic_cancer, solid_tumor) AS comorbidity_cancer
    FROM comorbidity_flags
) g USING (hadm_id)
