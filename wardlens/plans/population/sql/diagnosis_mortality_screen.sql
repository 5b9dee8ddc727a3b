-- uses: coded_stays, mortality_flags
WITH cells AS (
    SELECT *, (SELECT count(*) FROM mortality_flags WHERE death_icu = 1) - a AS c,
           (SELECT count(*) FROM mortality_flags WHERE death_icu = 0) - b AS d
    FROM (SELECT icd9_code, count(*) FILTER (death_icu = 1) AS a, count(*) FILTER (death_icu = 0) AS b FROM coded_stays GROUP BY ALL)
), ratios AS (
    SELECT *, if(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS ratio,
           if(least(a, b, c, d) > 0, sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL) AS se, pow(ln(ratio) / se, 2) / 2 AS x
    FROM cells
)
SELECT icd9_code, short_title, a AS code_deaths, b AS code_survivors, c AS other_deaths, d AS other_survivors, ratio,
       ratio / exp(1.959964 * se) AS low, ratio * exp(1.959964 * se) AS high,
       if(x > 30, 0, 1 - list_sum([pow(x, k + 0.5) * exp(-x - lgamma(k + 1.5)) FOR k IN range(150)])) AS p_value
FROM ratios LEFT JOIN d_icd_diagnoses USING (icd9_code)
