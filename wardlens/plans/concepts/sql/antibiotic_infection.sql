-- uses: suspected_infection, antibiotic_orders
SELECT icustay_id, culture_time, atb_time,
       date_diff('microsecond', culture_time, atb_time) / 3600e6 AS hours_to_antibiotic, infection,
       (hours_to_antibiotic BETWEEN -24 AND 72 IS TRUE)::INT AS infection_antibiotic
FROM suspected_infection JOIN antibiotic_orders USING (icustay_id)
