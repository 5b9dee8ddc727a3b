-- uses: exposure_means, selection_steps
SELECT s.icustay_id, coalesce(n_samples, 0) AS n_samples, po2 AS twavg_po2, class AS hypero2
FROM selection_steps s LEFT JOIN exposure_means m ON m.icustay_id = s.icustay_id AND weighting = 'weight'
WHERE last_step = 9
