SELECT *, rate * (date_diff('microsecond', starttime, endtime) / 60e6) AS amount
FROM (
    SELECT icustay_id, starttime,
           least(max(endtime), lead(starttime) OVER (PARTITION BY icustay_id ORDER BY starttime)) AS endtime,
           max(rate) AS rate
    FROM therapyevents t
    WHERE therapy = 'norepinephrine' AND icustay_id IS NOT NULL AND isfinite(t.rate) AND t.endtime > starttime
    GROUP BY icustay_id, starttime
)
