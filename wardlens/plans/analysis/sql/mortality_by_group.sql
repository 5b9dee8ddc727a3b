-- uses: whole_analysis_cohort
SELECT hypero2, count(icustay_id) AS n_stays, count(*) FILTER (death_icu = 1) AS deaths_icu,
       count(*) FILTER (death_hosp = 1) AS deaths_hosp, count(*) FILTER (death_thirtydays = 1) AS deaths_thirtydays,
       avg(death_icu) AS icu_mortality
FROM (VALUES ('normo'), ('hyper')) groups(hypero2) LEFT JOIN whole_analysis_cohort USING (hypero2)
GROUP BY hypero2
