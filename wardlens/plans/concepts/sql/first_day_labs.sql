-- uses: early_results
SELECT s.icustay_id,
       min(valuenum) FILTER (itemid = 50862) AS albumin_min_firstday,
       min(valuenum) FILTER (itemid = 50882) AS bicarbonate_min_firstday,
       max(valuenum) FILTER (itemid = 50885) AS bilirubin_max_firstday,
       max(valuenum) FILTER (itemid = 50912) AS creatinine_max_firstday,
       max(valuenum) FILTER (itemid = 50902) AS chloride_max_firstday,
       max(valuenum) FILTER (itemid = 50983) AS sodium_max_firstday,
       max(valuenum) FILTER (itemid = 50971) AS potassium_max_firstday,
       min(valuenum) FILTER (itemid = 51221) AS hematocrit_min_firstday,
       min(valuenum) FILTER (itemid = 51222) AS hemoglobin_min_firstday,
       min(valuenum) FILTER (itemid = 51265) AS platelet_min_firstday,
       min(valuenum) FILTER (itemid = 51275) AS ptt_min_firstday
FROM icustays s LEFT JOIN early_results r ON r.icustay_id = s.icustay_id AND valuenum > 0
GROUP BY s.icustay_id
