-- uses: whole_analysis_cohort, mortality_by_group
WITH terms AS (
    SELECT g.hypero2, t.los_icu, count(*) AS n, count(*) FILTER (c.hypero2 = g.hypero2) / count(*) AS share,
           count(*) FILTER (c.los_icu = t.los_icu AND c.death_icu = 1) AS d
    FROM mortality_by_group g, (SELECT DISTINCT los_icu FROM whole_analysis_cohort WHERE death_icu = 1) t
    JOIN whole_analysis_cohort c ON c.los_icu >= t.los_icu
    GROUP BY ALL
), tests AS (
    SELECT hypero2, n_stays, deaths_icu AS observed, coalesce(sum(d * share), 0) AS expected,
           coalesce(sum(d * share * (1 - share) * (n - d) / nullif(n - 1, 0)), 0) AS variance,
           pow(observed - expected, 2) / nullif(variance, 0) AS chi_square
    FROM mortality_by_group LEFT JOIN terms USING (hypero2) GROUP BY hypero2, n_stays, deaths_icu
)
SELECT *, if(chi_square > 60, 0, 1 - list_sum([
           pow(chi_square / 2, k + 0.5) * exp(-chi_square / 2 - lgamma(k + 1.5)) FOR k IN range(150)
       ])) AS p_value
FROM tests
