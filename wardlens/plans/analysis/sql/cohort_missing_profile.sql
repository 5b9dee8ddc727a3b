-- uses: whole_analysis_cohort
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, variable))::INT AS position
FROM (SELECT count(*) - count(COLUMNS(*)) FROM whole_analysis_cohort) UNPIVOT (n_missing FOR variable IN (COLUMNS(*)))
