-- uses: stratum_summaries
SELECT variable, level, stratum, n, percent, median, q1, q3, p_value
FROM stratum_summaries
WHERE comparison = 'exposure'
  AND variable SIMILAR TO 'n|admission_age|bmi_firstday|sapsii|sofa|gender|first_careunit|admission_type|comorbidity_.*'
