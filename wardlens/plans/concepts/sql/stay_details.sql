SELECT s.icustay_id, s.subject_id, s.hadm_id, p.gender, a.admission_type,
       date_diff('microsecond', p.dob, a.admittime) / 86400e6 / 365.242 AS admission_age,
       date_diff('microsecond', s.intime, s.outtime) / 86400e6 AS los_icu,
       date_diff('microsecond', a.admittime, a.dischtime) / 86400e6 AS los_hospital,
       (dense_rank() OVER (PARTITION BY s.hadm_id ORDER BY s.intime))::INT AS icustay_seq
FROM icustays s
LEFT JOIN admissions a ON a.hadm_id = s.hadm_id
LEFT JOIN patients p ON p.subject_id = s.subject_id
