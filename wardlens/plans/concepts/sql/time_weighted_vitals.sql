-- uses: bedside_readings
SELECT icustay_id, label, count(*) AS n_samples, sum(weight) AS weight_hours,
       sum(weight * value) / nullif(sum(weight), 0) AS weighted_mean
FROM (
    SELECT *, lag(hour) OVER (PARTITION BY icustay_id, label ORDER BY charttime) AS last_hour,
           CASE WHEN last_hour IS NULL THEN hour WHEN hour < 24 THEN hour - last_hour ELSE 0 END AS weight
    FROM bedside_readings
    WHERE hour >= 0 AND label IN ('heart_rate', 'mean_bp', 'resp_rate', 'temperature', 'spo2', 'fio2')
)
GROUP BY icustay_id, label
