SELECT 'stay_patient' AS rule, 'icustays' AS table_name, count(*) AS n_rows, count(*) - count(p.subject_id) AS n_failed
FROM icustays s LEFT JOIN patients p ON p.subject_id = s.subject_id
UNION ALL SELECT 'stay_admission', 'icustays', count(*), count(*) - count(admittime)
FROM icustays LEFT JOIN admissions USING (hadm_id, subject_id)
UNION ALL SELECT 'stay_times', 'icustays', count(*), count(*) FILTER (outtime >= intime IS NOT TRUE) FROM icustays
UNION ALL SELECT 'stay_after_death', 'icustays', count(*), count(*) FILTER (dod < date_trunc('day', intime))
FROM icustays LEFT JOIN patients USING (subject_id)
UNION ALL SELECT 'admission_times', 'admissions', count(*), count(*) FILTER (dischtime >= admittime IS NOT TRUE) FROM admissions
UNION ALL SELECT 'death_flag', 'patients', count(*), count(*) FILTER ((expire_flag = 1 IS TRUE) = (dod IS NULL)) FROM patients
UNION ALL SELECT 'lab_time', 'labevents', count(*), count(*) - count(charttime) FROM labevents
UNION ALL SELECT 'order_stay', 'prescriptions', count(*), count(*) - count(intime)
FROM prescriptions LEFT JOIN icustays USING (icustay_id)
UNION ALL SELECT 'therapy_times', 'therapyevents', count(*), count(*) FILTER (endtime > starttime IS NOT TRUE) FROM therapyevents
UNION ALL SELECT 'diagnosis_code', 'diagnoses_icd', count(*), count(*) - count(short_title)
FROM diagnoses_icd LEFT JOIN d_icd_diagnoses USING (icd9_code)
