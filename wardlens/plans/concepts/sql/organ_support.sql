-- uses: therapy_episodes
SELECT s.icustay_id,
       max(duration_hours) FILTER (therapy = 'ventilation' AND episode_num = 1) AS vent_first_duration,
       (bool_or(therapy = 'ventilation' AND endtime >= intime AND starttime <= intime + INTERVAL 24 HOURS) IS TRUE)::INT
           AS vent_firstday,
       (bool_or(
           therapy IN ('norepinephrine', 'epinephrine', 'dopamine', 'phenylephrine', 'vasopressin')
           AND date_diff('microsecond', intime, starttime) / 3600e6 BETWEEN 0 AND 24 AND outtime >= starttime
       ) IS TRUE)::INT AS vaso_firstday,
       coalesce(sum(date_diff('microsecond', starttime, endtime)) FILTER (therapy = 'norepinephrine'), 0) / 3600e6
           AS norepinephrine_duration,
       coalesce((
           SELECT max(rate) FROM therapyevents t
           WHERE t.icustay_id = s.icustay_id AND t.therapy = 'norepinephrine' AND t.endtime > t.starttime AND isfinite(rate)
       ), 0) AS norepinephrine_max_dose,
       (bool_or(therapy = 'dialysis') IS TRUE)::INT AS rrt
FROM icustays s LEFT JOIN therapy_episodes e ON e.icustay_id = s.icustay_id
GROUP BY s.icustay_id
