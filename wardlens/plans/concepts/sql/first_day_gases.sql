-- uses: arterial_gases
SELECT icustay_id, nullif(count(specimen), 0) AS abg_count,
       max(lactate) FILTER (early) AS lactate_max_firstday,
       max(pco2) FILTER (early) AS pco2_max_firstday,
       min(ph) FILTER (early) AS ph_min_firstday
FROM (
    SELECT *, date_diff('microsecond', intime, charttime) / 3600e6 BETWEEN -6 AND 24 AS early
    FROM icustays LEFT JOIN arterial_gases USING (icustay_id, subject_id)
)
GROUP BY icustay_id
