-- uses: sepsis_cohort, selection_steps
SELECT c.* FROM sepsis_cohort c JOIN selection_steps USING (icustay_id) WHERE last_step = 9
