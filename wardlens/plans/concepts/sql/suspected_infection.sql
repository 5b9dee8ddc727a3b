-- uses: systemic_orders
SELECT icustay_id, (culture_time IS NOT NULL)::INT AS culture, culture_time, (grew IS TRUE)::INT AS culture_positive,
       (nullif(date_diff('microsecond', culture_time, ordered), 0) / 3600e6 BETWEEN -24 AND 72 IS TRUE)::INT AS atb_ontime,
       culture * atb_ontime AS infection
FROM icustays
LEFT JOIN (SELECT icustay_id, min(startdate) AS ordered FROM systemic_orders GROUP BY ALL) USING (icustay_id)
LEFT JOIN (
    SELECT icustay_id, min(coalesce(charttime, chartdate)) AS culture_time, bool_or(length(org_name) > 0) AS grew
    FROM icustays JOIN microbiologyevents USING (hadm_id)
    WHERE least(abs(date_diff('microsecond', intime, charttime)), abs(date_diff('microsecond', intime, chartdate))) <= 86400e6
    GROUP BY ALL
) USING (icustay_id)
