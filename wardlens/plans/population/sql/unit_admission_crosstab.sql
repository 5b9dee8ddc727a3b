SELECT first_careunit, count(*) FILTER (admission_type = 'ELECTIVE') AS n_elective,
       count(*) FILTER (admission_type = 'EMERGENCY') AS n_emergency,
       count(*) FILTER (admission_type = 'URGENT') AS n_urgent, count(*) FILTER (admission_type = 'NEWBORN') AS n_newborn,
       count(*) - n_elective - n_emergency - n_urgent - n_newborn AS n_other, count(*) AS n_total
FROM icustays JOIN admissions USING (hadm_id)
WHERE first_careunit IS NOT NULL AND admission_type IS NOT NULL
GROUP BY first_careunit
