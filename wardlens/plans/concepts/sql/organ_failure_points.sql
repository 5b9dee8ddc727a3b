-- uses: first_day_oxygenation, first_day_labs, first_day_vitals, first_day_coma_score, organ_support
SELECT *, list_sum([0, respiration, coagulation, liver, cardiovascular, cns, renal])::INT AS total
FROM (
    SELECT icustay_id,
           list_sum([(ratio < bound)::INT FOR bound IN [400, 300, 200, 100]])::INT AS respiration,
           list_sum([(platelet_min_firstday < bound)::INT FOR bound IN [150, 100, 50, 20]])::INT AS coagulation,
           list_sum([(bilirubin_max_firstday >= bound)::INT FOR bound IN [1.2, 2, 6, 12]])::INT AS liver,
           if(vaso_firstday = 1, 3, (mean_bp_min < 70)::INT) AS cardiovascular,
           list_sum([(gcs_min < bound)::INT FOR bound IN [15, 13, 10, 6]])::INT AS cns,
           list_sum([(creatinine_max_firstday >= bound)::INT FOR bound IN [1.2, 2, 3.5, 5]])::INT AS renal
    FROM first_day_labs
    JOIN first_day_vitals USING (icustay_id)
    JOIN first_day_coma_score USING (icustay_id)
    JOIN organ_support USING (icustay_id)
    LEFT JOIN (SELECT icustay_id, min(pao2fio2) AS ratio FROM first_day_oxygenation GROUP BY ALL) USING (icustay_id)
)
