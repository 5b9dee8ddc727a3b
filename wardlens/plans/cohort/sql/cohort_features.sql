-- uses: all_stay_features
SELECT subject_id, hadm_id, icustay_id, first_careunit, intime, outtime, los_icu, los_hospital, vent_first_duration,
       culture_time, vaso_firstday, admission_age, bmi_firstday, icustay_seq, abg_count, lactate_max_firstday,
       ph_min_firstday, bicarbonate_min_firstday, bilirubin_max_firstday, creatinine_max_firstday, comorbidity_liver,
       comorbidity_cancer, sofa, sapsii, noso_vap, death_icu, flag_infection, flag_sepsis, flag_shock, flag_include
FROM all_stay_features
