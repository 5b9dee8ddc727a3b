WITH records AS (
    SELECT icustay_id, therapy, starttime, max(endtime) AS endtime
    FROM therapyevents WHERE icustay_id IS NOT NULL AND therapy IS NOT NULL AND endtime > starttime GROUP BY ALL
), marked AS (
    SELECT *, starttime > max(endtime) OVER earlier + to_hours(if(therapy = 'ventilation', 8, 0)) IS NOT FALSE AS opens
    FROM records
    WINDOW earlier AS (PARTITION BY icustay_id, therapy ORDER BY starttime ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY icustay_id, therapy ORDER BY starttime))::INT AS episode_num
    FROM marked
)
SELECT icustay_id, therapy, episode_num, min(starttime) AS starttime, max(endtime) AS endtime,
       date_diff('microsecond', min(starttime), max(endtime)) / 3600e6 AS duration_hours
FROM numbered GROUP BY icustay_id, therapy, episode_num
