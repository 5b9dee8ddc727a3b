-- uses: sepsis_gases
SELECT icustay_id, charttime, charttime::VARCHAR AS charttime_text, po2
FROM sepsis_gases JOIN icustays USING (icustay_id)
WHERE flag_shock = 1 AND po2 IS NOT NULL AND charttime >= intime
