-- uses: cohort_values
SELECT variable, kind, level, if(kind = 'continuous', count(value), count(*)) AS n,
       if(kind = 'continuous', count(*) - count(value), NULL) AS n_missing,
       if(kind = 'categorical', 100 * count(*) / sum(count(*)) OVER (PARTITION BY variable), NULL) AS percent,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM cohort_values GROUP BY variable, kind, level
