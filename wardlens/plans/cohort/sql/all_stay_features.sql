-- uses: stay_details, mortality_flags, suspected_infection, first_day_gases, first_day_labs
-- uses: first_day_body_size, organ_support, comorbidity_groups, hospital_infection_flags
-- rules_passed counts the eligibility rules that hold before the first one fails.
SELECT * EXCLUDE (culture, atb_ontime, infection, vent_firstday), infection AS flag_infection,
       infection * (sofa >= 2 IS TRUE)::INT AS flag_sepsis,
       flag_sepsis * vaso_firstday * (lactate_max_firstday >= 2 IS TRUE)::INT AS flag_shock,
       list_position([passed IS TRUE FOR passed IN [
           admission_age >= 18, icustay_seq = 1, los_icu >= 1, first_careunit NOT IN ('CSRU', 'CCU', 'TSICU'),
           abg_count >= 1, vent_first_duration >= 24, false
       ]], false) - 1 AS rules_passed,
       (rules_passed = 6)::INT AS flag_include
FROM icustays
NATURAL JOIN stay_details NATURAL JOIN mortality_flags NATURAL JOIN suspected_infection
NATURAL JOIN first_day_gases NATURAL JOIN first_day_labs NATURAL JOIN first_day_body_size
NATURAL JOIN organ_support NATURAL JOIN comorbidity_groups NATURAL JOIN hospital_infection_flags
