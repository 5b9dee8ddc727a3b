-- uses: all_stay_features
SELECT subject_id, icustay_id, hadm_id FROM all_stay_features WHERE flag_include * flag_shock = 1
UNION ALL BY NAME
SELECT COLUMNS('^source_') FROM chart_reviews WHERE false
