SELECT s.icustay_id, p.expire_flag AS death,
       (p.dod <= s.outtime IS TRUE)::INT AS death_icu,
       (p.dod <= a.dischtime IS TRUE)::INT AS death_hosp,
       (p.dod <= a.admittime + INTERVAL 720 HOURS IS TRUE)::INT AS death_thirtydays
FROM icustays s
LEFT JOIN admissions a ON a.hadm_id = s.hadm_id
LEFT JOIN patients p ON p.subject_id = s.subject_id
