SELECT (2 - grouping(chapter) - grouping(category))::INT AS depth, chapter, category, count(*) AS n_rows,
       count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT subject_id) AS n_patients
FROM (
    SELECT hadm_id, subject_id, coalesce(chapter, 'unmapped') AS chapter, coalesce(category, 'unmapped') AS category
    FROM diagnoses_icd LEFT JOIN d_icd_diagnoses USING (icd9_code)
)
GROUP BY ROLLUP (chapter, category)
