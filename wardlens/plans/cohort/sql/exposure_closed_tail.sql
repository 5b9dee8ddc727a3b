-- uses: exposure_groups, exposure_means
SELECT g.icustay_id, twavg_po2, hypero2, po2 AS twavg_closed, class AS hypero2_closed,
       (hypero2 IS DISTINCT FROM class)::INT AS regrouped
FROM exposure_groups g LEFT JOIN exposure_means m ON m.icustay_id = g.icustay_id AND weighting = 'closed_weight'
