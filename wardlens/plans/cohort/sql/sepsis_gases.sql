-- uses: all_stay_features, arterial_gases
SELECT g.*, flag_shock FROM arterial_gases g JOIN all_stay_features USING (icustay_id) WHERE flag_include * flag_sepsis = 1
