-- uses: whole_analysis_cohort
WITH steps AS (
    SELECT hypero2, los_icu AS days, count(*) FILTER (death_icu = 1) AS n_event, count(*) FILTER (death_icu = 0) AS n_censor,
           (sum(count(*)) OVER (PARTITION BY hypero2 ORDER BY los_icu DESC))::BIGINT AS n_risk
    FROM whole_analysis_cohort GROUP BY hypero2, los_icu
), curves AS (
    SELECT *, row_number() OVER curve AS step, product(1 - n_event / n_risk) OVER curve AS survival,
           if(n_risk = n_event, NULL, sqrt(sum(n_event / nullif(n_risk * (n_risk - n_event), 0)) OVER curve)) AS spread
    FROM steps WINDOW curve AS (PARTITION BY hypero2 ORDER BY days)
)
SELECT hypero2, step, days, n_risk, n_event, n_censor, survival, survival * spread AS std_error,
       survival / exp(1.959964 * spread) AS low, if(spread IS NULL, NULL, least(survival * exp(1.959964 * spread), 1)) AS high
FROM curves
