SELECT itemid, count(x) AS n, count(*) - count(x) AS n_missing, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS maximum, stddev_samp(x) AS sd
FROM (SELECT DISTINCT ON (row_id) itemid, if(isfinite(valuenum), valuenum, NULL) AS x FROM labevents)
GROUP BY itemid
