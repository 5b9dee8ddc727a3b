-- uses: stratum_summaries, two_group_tests, table_demographics
SELECT variable, level, stratum, n, percent, median, q1, q3, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, p_value
FROM stratum_summaries
WHERE comparison = 'survival' AND (
    variable IN (SELECT variable FROM table_demographics)
    OR variable SIMILAR TO 'hypero2|twavg_po2|(source|lactate|pco2|ph|bicarbonate|albumin|bilirubin|creatinine|hemoglobin)_.*'
)
UNION ALL BY NAME
SELECT variable, stratum, s.n, mean, sd, t.p_value
FROM stratum_summaries s JOIN two_group_tests t USING (comparison, variable)
WHERE comparison = 'survival' AND test = 'anova' AND variable SIMILAR TO 'norepinephrine_.*'
