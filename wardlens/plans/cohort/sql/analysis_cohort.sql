-- uses: whole_analysis_cohort
SELECT subject_id, icustay_id, hadm_id, first_po2, first_careunit, first_wardid, admission_type, intime, outtime,
       los_icu, los_hospital, admission_age, gender, bmi_firstday, abg_count, lactate_max_firstday, ph_min_firstday,
       bicarbonate_min_firstday, bilirubin_max_firstday, creatinine_max_firstday, comorbidity_liver, comorbidity_cancer,
       sofa, sapsii, source_other, death_thirtydays, death_icu, death_hosp, twavg_po2, hypero2
FROM whole_analysis_cohort
