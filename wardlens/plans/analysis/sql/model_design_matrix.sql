-- uses: whole_analysis_cohort
SELECT * FROM (
    SELECT icustay_id, (hypero2 = 'hyper')::DOUBLE AS hypero2_bin, sofa::DOUBLE AS sofa,
           comorbidity_liver::DOUBLE AS comorbidity_liver1, comorbidity_cancer::DOUBLE AS comorbidity_cancer1,
           lactate_max_firstday, ph_min_firstday, bicarbonate_min_firstday, bilirubin_max_firstday,
           creatinine_max_firstday, source_other::DOUBLE AS source_other1,
           twavg_po2, death_icu, death_hosp, death_thirtydays, los_icu, los_hospital
    FROM whole_analysis_cohort
)
WHERE COLUMNS(* EXCLUDE (los_icu, los_hospital)) IS NOT NULL
