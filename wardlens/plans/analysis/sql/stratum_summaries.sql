-- uses: cohort_values, two_group_tests
-- Every variable in every stratum of both comparisons; the descriptive tables are selections from this.
WITH strata(comparison, stratum) AS (
    VALUES ('exposure', 'all'), ('exposure', 'normo'), ('exposure', 'hyper'),
           ('survival', 'all'), ('survival', 'survived'), ('survival', 'deceased')
), members AS (
    SELECT *, stratum IN ('all', exposure, survival) AS inside FROM cohort_values, strata
), shown AS (
    SELECT variable, level FROM cohort_values WHERE level IS NOT NULL GROUP BY variable, level
    QUALIFY count(*) OVER (PARTITION BY variable) != 2
         OR row_number() OVER (PARTITION BY variable ORDER BY level != 'normo', try_cast(level AS INT), level) = 2
), summaries AS (
    SELECT comparison, stratum, 'n' AS variable,
           (SELECT count(*) FROM cohort_values WHERE variable = 'sofa' AND stratum IN ('all', exposure, survival)) AS n
    FROM strata
    UNION ALL BY NAME
    SELECT comparison, stratum, variable, count(x) AS n, median(x) AS median, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_samp(x) AS sd
    FROM (SELECT *, if(inside, value, NULL) AS x FROM members WHERE kind = 'continuous') GROUP BY ALL
    UNION ALL BY NAME
    SELECT comparison, stratum, variable, s.level, count(*) FILTER (inside AND m.level = s.level) AS n,
           100 * n / nullif(count(m.level) FILTER (inside), 0) AS percent
    FROM members m JOIN shown s USING (variable) GROUP BY comparison, stratum, variable, s.level
)
SELECT s.*, t.p_value
FROM summaries s LEFT JOIN (SELECT * FROM two_group_tests WHERE test != 'anova') t USING (comparison, variable)
