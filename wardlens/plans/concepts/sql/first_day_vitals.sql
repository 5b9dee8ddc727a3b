-- uses: bedside_readings
SELECT s.icustay_id, COLUMNS('^(heart_rate|mean_bp|resp_rate|temperature|spo2)_(min|max|mean)$'), urine_total
FROM icustays s LEFT JOIN (
    SELECT * FROM (SELECT icustay_id, label, value FROM bedside_readings WHERE hour BETWEEN 0 AND 24)
    PIVOT (
        min(value) AS min, max(value) AS max, avg(value) AS mean, sum(value) AS total
        FOR label IN ('heart_rate', 'mean_bp', 'resp_rate', 'temperature', 'spo2', 'urine')
    )
) v ON v.icustay_id = s.icustay_id
