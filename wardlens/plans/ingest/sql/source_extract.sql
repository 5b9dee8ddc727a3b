SELECT table_name, column_name, n_rows, n_rows - filled AS n_null
FROM (
    SELECT 'patients' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM patients
    UNION ALL BY NAME SELECT 'admissions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM admissions
    UNION ALL BY NAME SELECT 'icustays' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM icustays
    UNION ALL BY NAME SELECT 'labevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM labevents
    UNION ALL BY NAME SELECT 'chartevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM chartevents
    UNION ALL BY NAME SELECT 'therapyevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM therapyevents
    UNION ALL BY NAME SELECT 'microbiologyevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM microbiologyevents
    UNION ALL BY NAME SELECT 'prescriptions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM prescriptions
    UNION ALL BY NAME SELECT 'diagnoses_icd' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM diagnoses_icd
    UNION ALL BY NAME SELECT 'd_icd_diagnoses' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM d_icd_diagnoses
    UNION ALL BY NAME SELECT 'noteevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM noteevents
    UNION ALL BY NAME SELECT 'chart_reviews' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM chart_reviews
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
