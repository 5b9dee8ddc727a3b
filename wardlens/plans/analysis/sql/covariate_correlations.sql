-- uses: whole_analysis_cohort
WITH candidates AS (
    SELECT icustay_id, sapsii, sofa, (hypero2 = 'hyper')::INT AS hypero2_bin, source_other,
           COLUMNS('^comorbidity_(liver|cancer)$|^(lactate|ph|bicarbonate|bilirubin|creatinine)_')
    FROM whole_analysis_cohort
), complete AS (
    SELECT * FROM (SELECT * FROM candidates WHERE COLUMNS(*) IS NOT NULL)
    UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (icustay_id))))
)
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM complete a JOIN complete b USING (icustay_id) GROUP BY ALL
