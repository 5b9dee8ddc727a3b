-- uses: whole_analysis_cohort
WITH counted AS (
    SELECT icd9_code, count(*) AS n, (SELECT count(*) FROM whole_analysis_cohort) AS stays
    FROM diagnoses_icd SEMI JOIN whole_analysis_cohort USING (subject_id) GROUP BY icd9_code
), shares AS (
    SELECT *, 1000 * n // stays AS whole, 2 * (1000 * n % stays) AS twice_rest,
           whole + if(twice_rest = stays, whole % 2, (twice_rest > stays)::INT) AS tenths
    FROM counted
)
SELECT (row_number() OVER (ORDER BY n DESC, icd9_code NULLS LAST))::INT AS position, icd9_code, short_title, n,
       tenths / 10 AS percent, n || ' (' || tenths // 10 || if(tenths % 10 = 0, '', '.' || tenths % 10) || ')' AS label
FROM shares LEFT JOIN d_icd_diagnoses USING (icd9_code)
QUALIFY position <= 20
