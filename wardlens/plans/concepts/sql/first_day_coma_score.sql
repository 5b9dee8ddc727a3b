-- uses: bedside_readings
WITH parts AS (
    SELECT * FROM bedside_readings WHERE hour BETWEEN 0 AND 24 AND label IN ('gcs_eye', 'gcs_verbal', 'gcs_motor')
), assessments AS (
    SELECT a.icustay_id, a.charttime,
           coalesce(arg_max(p.value, p.charttime) FILTER (p.label = 'gcs_eye'), 4)
           + coalesce(arg_max(p.value, p.charttime) FILTER (p.label = 'gcs_verbal'), 5)
           + coalesce(arg_max(p.value, p.charttime) FILTER (p.label = 'gcs_motor'), 6) AS total
    FROM parts a JOIN parts p
      ON p.icustay_id = a.icustay_id AND p.charttime BETWEEN a.charttime - INTERVAL 6 HOURS AND a.charttime
    GROUP BY a.icustay_id, a.charttime
)
SELECT icustay_id, count(total) AS n_assessments, min(total) AS gcs_min,
       first(charttime ORDER BY total, charttime) AS gcs_time
FROM icustays LEFT JOIN assessments USING (icustay_id)
GROUP BY icustay_id
