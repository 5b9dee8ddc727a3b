-- uses: stratum_summaries
SELECT variable, level, stratum, n, percent, median, q1, q3, p_value,
       if(count(variance) OVER pair = 2,
          (max(centre) OVER pair - min(centre) OVER pair) / nullif(sqrt(avg(variance) OVER pair), 0), NULL) AS smd
FROM (
    SELECT *, coalesce(mean, percent / 100) AS centre, coalesce(sd * sd, percent / 100 * (1 - percent / 100)) AS variance
    FROM stratum_summaries
    WHERE comparison = 'exposure' AND stratum != 'all'
      AND variable SIMILAR TO 'n|(death|los|norepinephrine)_.*|noso_(vap|urinary|cvc_other)'
)
WINDOW pair AS (PARTITION BY variable)
