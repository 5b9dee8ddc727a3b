-- uses: whole_analysis_cohort
SELECT bin_low, bin_low + 10 AS bin_high, count(*) FILTER (death_icu = 1) AS deaths,
       count(*) FILTER (death_icu = 0) AS survivors, if(deaths * survivors > 0, avg(death_icu), NULL) AS death_ratio
FROM (
    SELECT death_icu,
           10 * if(twavg_po2 = min(twavg_po2) OVER (), floor(twavg_po2 / 10), ceil(twavg_po2 / 10) - 1)::BIGINT AS bin_low
    FROM whole_analysis_cohort
)
GROUP BY bin_low
