-- uses: stratum_summaries
SELECT variable, level, stratum, n, percent, p_value
FROM stratum_summaries WHERE comparison = 'exposure' AND variable SIMILAR TO 'n|source_.*'
