SELECT icustay_id, first_careunit, itemid, charttime, valuenum
FROM icustays JOIN labevents USING (subject_id)
WHERE isfinite(valuenum) AND date_diff('microsecond', intime, charttime) / 3600e6 BETWEEN -6 AND 24
