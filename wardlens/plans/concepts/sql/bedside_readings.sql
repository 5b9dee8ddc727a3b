SELECT icustay_id, intime, outtime, label, charttime,
       date_diff('microsecond', intime, charttime) / 3600e6 AS hour, max(valuenum) AS value
FROM chartevents JOIN icustays USING (icustay_id)
WHERE charttime IS NOT NULL AND isfinite(valuenum) AND struck_out IS DISTINCT FROM 1
GROUP BY ALL
