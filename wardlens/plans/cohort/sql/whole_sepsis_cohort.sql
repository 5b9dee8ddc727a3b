-- uses: all_stay_features, arterial_gases, review_merge
-- The mean is rounded in whole numbers: its sum is in millionths, the result in hundredths.
SELECT f.* EXCLUDE (
           culture_time, culture_positive, icustay_seq, death, flag_infection, flag_sepsis, flag_include, rules_passed
       ),
       series[1] AS first_po2,
       sign(total) * ((2 * abs(total) + len(early) * 10000) // (len(early) * 20000)) / 100 AS avg_24_po2,
       list_min(early) AS min_24_po2, list_max(early) AS max_24_po2,
       r.* EXCLUDE (icustay_id, subject_id, hadm_id, review_id, reviewed_at, not_sepsis)
FROM all_stay_features f
LEFT JOIN review_merge r ON r.icustay_id = f.icustay_id
LEFT JOIN (
    SELECT *, list_sum([(po2 * 1e6)::HUGEINT FOR po2 IN early]) AS total
    FROM (
        SELECT icustay_id, list(po2 ORDER BY charttime NULLS LAST) AS series,
               list(po2) FILTER (charttime <= intime + INTERVAL 24 HOURS) AS early
        FROM arterial_gases JOIN icustays USING (icustay_id) WHERE po2 IS NOT NULL GROUP BY icustay_id
    )
) o ON o.icustay_id = f.icustay_id
WHERE flag_include * flag_sepsis = 1
