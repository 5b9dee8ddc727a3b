-- uses: whole_analysis_cohort
WITH cells AS (
    SELECT cutoff,
           count(*) FILTER (twavg_po2 > cutoff AND death_icu = 1) AS a, count(*) FILTER (twavg_po2 > cutoff AND death_icu = 0) AS b,
           count(*) FILTER (twavg_po2 <= cutoff AND death_icu = 1) AS c, count(*) FILTER (twavg_po2 <= cutoff AND death_icu = 0) AS d,
           if(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS ratio,
           if(least(a, b, c, d) > 0, sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL) AS se
    FROM (VALUES (100), (200), (300)) cutoffs(cutoff) LEFT JOIN whole_analysis_cohort ON true GROUP BY cutoff
)
SELECT cutoff, a AS exposed_deaths, b AS exposed_survivors, c AS other_deaths, d AS other_survivors, ratio,
       ratio / exp(1.959964 * se) AS low, ratio * exp(1.959964 * se) AS high,
       if(x > 30, 0, 1 - list_sum([pow(x, k + 0.5) * exp(-x - lgamma(k + 1.5)) FOR k IN range(150)])) AS p_value
FROM (SELECT *, pow(ln(ratio) / se, 2) / 2 AS x FROM cells)
