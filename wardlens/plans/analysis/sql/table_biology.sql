-- uses: stratum_summaries
SELECT variable, stratum, n, median, q1, q3, p_value
FROM stratum_summaries WHERE comparison = 'exposure' AND variable SIMILAR TO 'n|.*_po2|.*_(min|max)_firstday'
