-- uses: whole_analysis_cohort
SELECT hypero2, days::INT AS days,
       (SELECT count(*) FROM whole_analysis_cohort c WHERE c.hypero2 = groups.hypero2 AND los_icu >= days) AS n_risk
FROM (VALUES ('normo'), ('hyper')) groups(hypero2), generate_series(0, 60, 10) times(days)
