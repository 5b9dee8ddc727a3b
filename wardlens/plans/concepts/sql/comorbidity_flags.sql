SELECT hadm_id, if(hadm_id IN (SELECT hadm_id FROM diagnoses_icd), sign(COLUMNS(* EXCLUDE (hadm_id)))::INT, NULL)
FROM (
    SELECT hadm_id, comorbidity
    FROM admissions LEFT JOIN diagnoses_icd USING (hadm_id) LEFT JOIN d_icd_diagnoses USING (icd9_code)
)
PIVOT (
    count(*) FOR comorbidity IN (
        'congestive_heart_failure', 'cardiac_arrhythmias', 'valvular_disease', 'pulmonary_circulation',
        'peripheral_vascular', 'hypertension', 'paralysis', 'other_neurological', 'chronic_pulmonary',
        'diabetes_complicated', 'diabetes_uncomplicated', 'hypothyroidism', 'renal_failure', 'liver_disease',
        'lymphoma', 'metastatic_cancer', 'solid_tumor'
    )
)
