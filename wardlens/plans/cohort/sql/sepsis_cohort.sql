-- uses: whole_sepsis_cohort
SELECT subject_id, icustay_id, hadm_id, COLUMNS('_po2$'), intime, los_icu, vent_first_duration, vaso_firstday,
       admission_age, bmi_firstday, abg_count, lactate_max_firstday, creatinine_max_firstday, comorbidity_liver, sofa,
       noso_vap, COLUMNS('^source_'), death_icu, flag_shock
FROM whole_sepsis_cohort
