-- uses: suspected_infection, arterial_gases, cohort_features, sepsis_gases
-- uses: infection_source_template, review_merge, sepsis_cohort, shock_cohort
SELECT 'suspected_infection' AS table_name, count(*) AS n_rows, count(DISTINCT icustay_id) AS n_stays FROM suspected_infection
UNION ALL SELECT 'arterial_gases', count(*), count(DISTINCT icustay_id) FROM arterial_gases
UNION ALL SELECT 'cohort_features', count(*), count(DISTINCT icustay_id) FROM cohort_features
UNION ALL SELECT 'sepsis_gases', count(*), count(DISTINCT icustay_id) FROM sepsis_gases
UNION ALL SELECT 'infection_source_template', count(*), count(DISTINCT icustay_id) FROM infection_source_template
UNION ALL SELECT 'review_merge', count(*), count(DISTINCT icustay_id) FROM review_merge
UNION ALL SELECT 'sepsis_cohort', count(*), count(DISTINCT icustay_id) FROM sepsis_cohort
UNION ALL SELECT 'shock_cohort', count(*), count(DISTINCT icustay_id) FROM shock_cohort
