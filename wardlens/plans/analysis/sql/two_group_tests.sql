-- uses: cohort_values
-- Every test of every variable, between the exposure groups and between survivors and the deceased.
-- The tails are the series of the incomplete gamma and beta functions.
WITH grouped AS (
    SELECT * FROM cohort_values UNPIVOT (member FOR comparison IN (exposure, survival))
), cells AS (
    SELECT comparison, variable, level, member, count(g.level) AS observed
    FROM (SELECT DISTINCT comparison, variable, level FROM grouped WHERE level IS NOT NULL)
    JOIN (SELECT DISTINCT comparison, variable, member FROM grouped WHERE level IS NOT NULL) USING (comparison, variable)
    LEFT JOIN grouped g USING (comparison, variable, level, member)
    GROUP BY ALL
), expectations AS (
    SELECT *, sum(observed) OVER (PARTITION BY comparison, variable, level)
              * sum(observed) OVER (PARTITION BY comparison, variable, member)
              / sum(observed) OVER (PARTITION BY comparison, variable) AS expected,
           count(*) OVER (PARTITION BY comparison, variable, member) AS n_levels
    FROM cells
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY comparison, variable, value) AS ties,
           rank() OVER (PARTITION BY comparison, variable ORDER BY value) + (ties - 1) / 2 AS mid_rank
    FROM grouped WHERE value IS NOT NULL
), moments AS (
    SELECT comparison, variable, member, count(*) AS size, sum(mid_rank) AS ranks, sum(ties * ties - 1) AS tied,
           avg(value) AS mean, if(min(value) = max(value), 0, var_pop(value) * count(*)) AS squares
    FROM ranked GROUP BY ALL
), statistics AS (
    SELECT comparison, variable, 'chi_square' AS test, n_levels - 1 AS df,
           sum(pow(greatest(abs(observed - expected) - if(n_levels = 2, 0.5, 0), 0), 2) / expected) AS statistic
    FROM expectations WHERE n_levels > 1 GROUP BY ALL HAVING count(DISTINCT member) = 2
    UNION ALL
    SELECT comparison, variable, 'kruskal', 1,
           12 * product(size) * pow(max(ranks / size) - min(ranks / size), 2) / (pow(sum(size), 2) * (sum(size) + 1))
           / nullif(1 - sum(tied) / (pow(sum(size), 3) - sum(size)), 0)
    FROM moments GROUP BY comparison, variable HAVING count(*) = 2
    UNION ALL
    SELECT comparison, variable, 'anova', 1,
           product(size) / sum(size) * pow(max(mean) - min(mean), 2) * (sum(size) - 2) / nullif(sum(squares), 0)
    FROM moments GROUP BY comparison, variable HAVING count(*) = 2
), tests AS (
    SELECT comparison, variable, unnest(if(kind = 'continuous', ['kruskal', 'anova'], ['chi_square'])) AS test,
           count(value) + count(level) AS n
    FROM grouped GROUP BY comparison, variable, kind
)
SELECT comparison, variable, test, n, statistic, if(statistic IS NULL, NULL, df)::INT AS df,
       CASE WHEN statistic = 0 THEN 1
            WHEN test != 'anova' THEN if(statistic > 400, 0, 1 - list_sum([
                exp((df / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(df / 2 + k + 1)) FOR k IN range(500)
            ]))
            WHEN x < 0.1 THEN 1 - list_sum([
                exp((k + 0.5) * ln(x) + b * ln(1 - x) + lgamma(b + k + 0.5) - lgamma(b) - lgamma(k + 1.5)) FOR k IN range(n + 50)
            ])
            ELSE list_sum([
                exp((k + b) * ln(1 - x) + 0.5 * ln(x) + lgamma(b + k + 0.5) - lgamma(0.5) - lgamma(b + k + 1)) FOR k IN range(500)
            ])
       END AS p_value
FROM (
    SELECT *, statistic / (statistic + n - 2) AS x, (n - 2) / 2 AS b
    FROM tests LEFT JOIN statistics USING (comparison, variable, test)
)
