-- uses: coded_stays
SELECT icd9_code, days, sum(ends)::BIGINT AS n_stays, sum(if(los_icu >= days, ends, 0))::BIGINT AS n_risk,
       sum(if(los_icu <= days, deaths, 0))::BIGINT AS n_events,
       product(if(los_icu <= days, 1 - deaths / at_risk, 1)) AS survival
FROM (
    SELECT icd9_code, los_icu, count(*) AS ends, sum(death_icu) AS deaths,
           sum(count(*)) OVER (PARTITION BY icd9_code ORDER BY los_icu DESC) AS at_risk
    FROM coded_stays WHERE los_icu >= 0 GROUP BY icd9_code, los_icu
), (VALUES (7), (14), (28)) times(days)
GROUP BY icd9_code, days
