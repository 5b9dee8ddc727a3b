-- uses: weighted_samples
SELECT icustay_id, sample_num, charttime, po2, gap / 3600e6 AS gap_hours, weight / 3600e6 AS weight_hours
FROM weighted_samples
