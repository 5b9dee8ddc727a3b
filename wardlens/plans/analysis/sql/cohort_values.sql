-- uses: whole_analysis_cohort
-- One row per cohort stay and variable: a continuous one has a value, a categorical one a level.
SELECT exposure, survival, variable,
       if(variable SIMILAR TO '(comorbidity|noso|source|death)_.*'
          OR variable IN ('gender', 'first_careunit', 'first_wardid', 'admission_type', 'hypero2', 'vaso_firstday', 'rrt', 'flag_shock'),
          'categorical', 'continuous') AS kind,
       if(kind = 'categorical', text, NULL) AS level,
       CASE WHEN kind = 'categorical' THEN NULL WHEN variable = 'admission_age' AND text::DOUBLE > 300 THEN 89
            ELSE text::DOUBLE END AS value
FROM (
    SELECT hypero2 AS exposure, if(death_icu = 1, 'deceased', 'survived') AS survival,
           COLUMNS(* EXCLUDE (subject_id, hadm_id, icustay_id, intime, outtime))::VARCHAR
    FROM whole_analysis_cohort
) UNPIVOT INCLUDE NULLS (text FOR variable IN (COLUMNS(* EXCLUDE (exposure, survival))))
