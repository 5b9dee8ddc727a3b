-- An episode runs from a start that no record spans to the first end after it that no record spans.
WITH records AS (
    SELECT DISTINCT icustay_id, starttime, endtime FROM therapyevents
    WHERE icustay_id IS NOT NULL AND endtime > starttime
      AND therapy IN ('norepinephrine', 'epinephrine', 'dopamine', 'phenylephrine', 'vasopressin')
), starts AS (
    SELECT r.* FROM records r ANTI JOIN records o
      ON o.icustay_id = r.icustay_id AND o.starttime < r.starttime AND o.endtime >= r.starttime
), ends AS (
    SELECT r.* FROM records r ANTI JOIN records o
      ON o.icustay_id = r.icustay_id AND o.starttime <= r.endtime AND o.endtime > r.endtime
)
SELECT s.icustay_id, (row_number() OVER (PARTITION BY s.icustay_id ORDER BY s.starttime))::INT AS episode_num,
       s.starttime, min(e.endtime) AS endtime,
       date_diff('microsecond', s.starttime, min(e.endtime)) / 3600e6 AS duration_hours
FROM starts s JOIN ends e ON e.icustay_id = s.icustay_id AND e.endtime > s.starttime
GROUP BY s.icustay_id, s.starttime
