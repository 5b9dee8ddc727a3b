-- uses: arterial_gases, selection_steps
-- Times and weights are in microseconds since ICU entry.
SELECT *, elapsed - earlier AS gap, if(sample_num = 1 OR elapsed < 86400000000, gap, 0) AS weight,
       if(sample_num > 1 AND elapsed >= 86400000000 AND earlier < 86400000000, 86400000000 - earlier, weight) AS closed_weight
FROM (
    SELECT icustay_id, charttime, po2, (row_number() OVER stay)::INT AS sample_num,
           date_diff('microsecond', intime, charttime) AS elapsed,
           coalesce(date_diff('microsecond', intime, lag(charttime) OVER stay), 0) AS earlier
    FROM arterial_gases JOIN icustays USING (icustay_id) JOIN selection_steps USING (icustay_id)
    WHERE last_step = 9 AND po2 IS NOT NULL AND charttime >= intime
    WINDOW stay AS (PARTITION BY icustay_id ORDER BY charttime)
)
