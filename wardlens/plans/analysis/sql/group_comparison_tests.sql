-- uses: two_group_tests
SELECT variable, test, n, statistic, df, if(p_value < 1e-12, 0, p_value) AS p_value
FROM two_group_tests WHERE comparison = 'exposure' AND variable != 'hypero2'
