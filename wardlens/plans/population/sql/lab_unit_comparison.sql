-- uses: first_values
-- The tails are the series of the incomplete gamma and beta functions.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS n, avg(valuenum) OVER (PARTITION BY itemid) AS grand_mean,
           count(*) OVER (PARTITION BY itemid, valuenum) AS ties,
           rank() OVER (PARTITION BY itemid ORDER BY valuenum) + (ties - 1) / 2 AS mid_rank
    FROM first_values WHERE first_careunit IS NOT NULL
), units AS (
    SELECT itemid, first_careunit, n, count(*) AS size, avg(mid_rank - (n + 1) / 2) AS rank_shift,
           sum(ties * ties - 1) AS tied, avg(valuenum - grand_mean) AS shift,
           if(min(valuenum) = max(valuenum), 0, var_pop(valuenum) * count(*)) AS squares
    FROM ranked GROUP BY itemid, first_careunit, n
), tests AS (
    SELECT itemid, n, count(*) AS n_groups, (n_groups - 1) / 2 AS a, (n - n_groups) / 2 AS b,
           if(n_groups > 1, 12 * sum(size * pow(rank_shift, 2)) / (n * (n + 1)) / nullif(1 - sum(tied) / (pow(n, 3) - n), 0), NULL) AS h,
           if(n_groups > 1, sum(size * pow(shift, 2)) / a * b / nullif(sum(squares), 0), NULL) AS f,
           a * f / (a * f + b) AS x
    FROM units GROUP BY itemid, n
)
SELECT itemid, n, n_groups, h AS kruskal_h,
       CASE WHEN h = 0 THEN 1 WHEN h > 400 THEN 0
            ELSE 1 - list_sum([exp((a + k) * ln(h / 2) - h / 2 - lgamma(a + k + 1)) FOR k IN range(500)])
       END AS kruskal_p,
       f AS anova_f,
       CASE WHEN f = 0 THEN 1
            WHEN x < 0.1 THEN 1 - list_sum([
                exp((a + k) * ln(x) + b * ln(1 - x) + lgamma(a + b + k) - lgamma(b) - lgamma(a + k + 1)) FOR k IN range(n + 50)
            ])
            ELSE list_sum([
                exp((b + k) * ln(1 - x) + a * ln(x) + lgamma(a + b + k) - lgamma(a) - lgamma(b + k + 1)) FOR k IN range(500)
            ])
       END AS anova_p
FROM tests
