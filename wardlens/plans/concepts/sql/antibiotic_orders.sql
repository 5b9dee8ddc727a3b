-- uses: systemic_orders
SELECT s.icustay_id, count(antibiotic) AS n_antibiotic, sign(count(antibiotic))::INT AS atb_poe,
       min(startdate) AS atb_time
FROM icustays s LEFT JOIN systemic_orders o ON o.icustay_id = s.icustay_id AND antibiotic
GROUP BY s.icustay_id
